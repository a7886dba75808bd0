"""Pure DataFrame transformations that build the star schema and detect changes between loads."""
