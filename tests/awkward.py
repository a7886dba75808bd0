"""A small synthetic forum dataset with ties, duplicates, boundary values and malformed text."""

from __future__ import annotations

import random
import zipfile
from datetime import timedelta

from askmart.schemas import QUESTION, QUESTION_TAG
from tests.support import at, build_zip_archive

SINGLE_LINE_TAGS = [
    "python",
    "Python",
    " python",
    "python\t",
    "ｐｙｔｈｏｎ",
    "c#",
    ".net",
    "",
    " ",
    "null",
    "NA",
    "nan",
    "None",
    "#N/A N/A",
    "caf\u00e9",
    "cafe\u0301",
    'a,"b"',
    '"',
    "back\\",
    '\\"',
    "\uff5e",
    "\U0001f9ea",
    "ΟΔΟΣ",
    "οδος",
    "x" * 2000,
    "odd\u2028break",
    None,
]
TAGS = [*SINGLE_LINE_TAGS, "two\nlines", "cr\r", "crlf\r\nend", '\0"']

# Year boundaries, ISO week 53, a leap day, DST transitions, and both sides of the Unix epoch.
_BOUNDARY_TIMESTAMPS = [
    at(text)
    for text in (
        "1969-12-31T23:59:59.999999",
        "2015-12-31T23:59:59.999999",
        "2016-01-01T00:00:00",
        "2016-02-29T23:30:00",
        "2016-03-13T10:00:00",
        "2016-11-06T08:30:00",
        "2017-01-01T00:00:00",
    )
]
# Gaps at and just above the thresholds for sessions, first hours, reposts and daily runs.
_GAPS = [
    timedelta(minutes=minutes, microseconds=microseconds)
    for minutes in (0, 0, 30, 60, 24 * 60, 25 * 60)
    for microseconds in (0, 0, 1)
]
_IDS = [-10, -3, 0, *range(1, 110), 2**31 + 1, 2**53 + 1, 2**63 - 1]
_HOT_ID = 7

_VALID_QUESTION_LINE = "1,2016-01-01T00:00:00Z,NA,NA,5,101,2"
_EDGE_CASE_FIELDS = [
    "",
    "NA",
    '"NA"',
    '""',
    '"7"',
    "-0",
    "007",
    "+7",
    " 7",
    "7 ",
    "7.0",
    "1e3",
    "-",
    "٧",
    '7"',
    '"7',
    '"7"7',
    '"7,7"',
    '"""7"""',
    "7\n",
    "7\r",
    "2147483647",
    "2147483648",
    "-2147483648",
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
    "0" * 30 + "1",
    "2016-02-29T12:00:00Z",
    '"2016-02-29T12:00:00-08:00"',
    "2015-02-29T12:00:00Z",
    "2016-01-01T24:00:00Z",
    "2016-01-01T23:59:60Z",
    "2016-01-01T00:00:00+18:00",
    "2016-01-01T00:00:00+18:01",
    "2016-01-01T00:00:00-00:00",
    "2016-01-01T00:00:00+05:60",
    "2016-01-01T00:00:00",
    "2016-01-01 00:00:00Z",
    "2016-01-01T00:00:00.5Z",
    "2016-1-1T00:00:00Z",
    "2016-01-01T00:00:00z",
    "1582-10-10T00:00:00Z",
    "0000-01-01T00:00:00Z",
    "2016-01-01",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every source table, keyed by table name."""
    rng = random.Random(seed)
    previous = [_random_question(rng, id_) for id_ in _IDS if rng.random() < 0.85]
    current = {row[0]: row for row in previous if rng.random() < 0.9}
    current |= {id_: _random_question(rng, id_) for id_ in rng.sample(_IDS, 20)}
    unchanged = (500, at("2016-07-01T00:00:00"), None, None, 0, None, None)
    previous += [unchanged, (501, at("2016-08-01T00:00:00"), None, None, 0, 1, 1)]
    questions = [
        *current.values(),
        unchanged,
        (502, at("2016-09-01"), None, None, 0, 1, 1),
    ]

    old_tags = [_random_tag_row(rng) for _ in range(450)] + [(1, "retired")]
    tags = [row for row in old_tags[:-1] if rng.random() < 0.85] + [
        (2, "new"),
        (900, "orphan"),
    ]
    tags += [_random_tag_row(rng) for _ in range(60)]
    rng.shuffle(tags)

    versions = [_random_question(rng, _random_id(rng)) for _ in range(120)]
    versions += rng.choices(versions, k=100) + [_random_question(rng, 502)]
    incoming_tags = [_random_tag_row(rng) for _ in range(200)] + [
        (3, f"fresh{n % 7}") for n in range(20)
    ]
    single_line_tags = [(id_, tag) for id_, tag in tags if tag in SINGLE_LINE_TAGS]
    return {
        "questions": questions,
        "questions_prev": previous,
        "question_tags": _shuffle_with_positions(rng, tags),
        "question_tags_prev": _shuffle_with_positions(rng, old_tags),
        "question_feed": _make_change_feed(
            rng, versions, lambda row: rng.choice([row[1], _random_timestamp(rng)])
        ),
        "tag_feed": _make_change_feed(
            rng, incoming_tags, lambda _: _random_timestamp(rng)
        ),
        "question_archives": _make_archives(
            rng, QUESTION.header, questions + questions[:5]
        ),
        "tag_archives": _make_archives(rng, QUESTION_TAG.header, single_line_tags),
        "question_lines": _make_csv_lines(rng, QUESTION.header, _VALID_QUESTION_LINE),
        "tag_lines": _make_csv_lines(rng, QUESTION_TAG.header, "1,python"),
        "downloads": [
            (download_id, dataset, _BOUNDARY_TIMESTAMPS[1], payload)
            for download_id, (dataset, payload, _, _) in enumerate(
                downloads_with_verdicts()
            )
        ],
        "erasure_requests": [
            (request_id, owner, _BOUNDARY_TIMESTAMPS[0])
            for request_id, owner in enumerate([1, 1, None, 2**40, 999])
        ],
        **_make_corrupted_star(rng, questions, tags),
    }


def downloads_with_verdicts() -> list[tuple]:
    """Return ``(dataset, payload, expected verdict, expected row count)`` cases, some corrupt."""
    valid_zip = build_zip_archive("Id,Tag\n1,a\n\nId,Tag\r\nbroken\r\n2,b")
    bad_crc_zip = build_zip_archive(
        "Id,Tag\n1,abcdef\n", method=zipfile.ZIP_STORED
    ).replace(b"abc", b"abd")
    return [
        ("question_tag", valid_zip, "ok", 3),
        ("question_tag", valid_zip, "ok", 3),
        ("question_tag", build_zip_archive("Id,Tag"), "ok", 0),
        ("question_tag", build_zip_archive("Id,Tag\n1,a\rb\n"), "ok", 1),
        (
            "question",
            build_zip_archive(f"{QUESTION.header}\r\n{_VALID_QUESTION_LINE}\r\n"),
            "ok",
            1,
        ),
        ("question", None, "no_payload", None),
        ("question", b"", "no_payload", None),
        ("question", b"<html>Not found</html>", "unreadable", None),
        ("question_tag", valid_zip[:-10], "unreadable", None),
        ("question_tag", bad_crc_zip, "unreadable", None),
        ("question_tag", build_zip_archive(b"Key,Tag\n1,\xff\n"), "unreadable", None),
        ("question_tag", build_zip_archive(), "member_count", None),
        ("question_tag", build_zip_archive("Id,Tag", "Id,Tag"), "member_count", None),
        ("question", valid_zip, "wrong_header", None),
        ("Question_Tag", valid_zip, "wrong_header", None),
        ("question_tag", build_zip_archive(""), "wrong_header", None),
        ("question_tag", build_zip_archive("\nId,Tag\n"), "wrong_header", None),
        ("question_tag", build_zip_archive("\ufeffId,Tag\n"), "wrong_header", None),
    ]


def _random_timestamp(rng: random.Random):
    return rng.choice(_BOUNDARY_TIMESTAMPS) + rng.choice(_GAPS)


def _random_id(rng: random.Random) -> int:
    return _HOT_ID if rng.random() < 1 / 3 else rng.choice(_IDS)


def _random_question(rng: random.Random, id_: int) -> tuple:
    created = _random_timestamp(rng)
    end_times = [None, None, None, created + rng.choice(_GAPS), _random_timestamp(rng)]
    return (
        id_,
        created,
        rng.choice(end_times),
        rng.choice(end_times),
        rng.choice([-(2**31), -1, 0, 0, 1, 1, 2**31 - 1]),
        rng.choice([None, 1, 1, 1, 1, -2, 3, 2**40, rng.randrange(10, 30)]),
        rng.choice([None, -1, 0, 0, 1, 2, 2**31 - 1]),
    )


def _random_tag_row(rng: random.Random) -> tuple:
    return _random_id(rng), rng.choice(TAGS if rng.random() < 0.5 else TAGS[:2])


def _make_corrupted_star(
    rng: random.Random, questions: list[tuple], tags: list[tuple]
) -> dict:
    """Build a star schema with wrong, missing or duplicate rows and null, orphan or ambiguous keys."""
    tag_keys = {
        tag: key for key, tag in enumerate(dict.fromkeys(tag for _, tag in tags))
    }
    days = [timestamp.date() for timestamp in _BOUNDARY_TIMESTAMPS]
    tables = {
        "published_dim_date": [
            (d, d.day, d.weekday(), d.isocalendar().week, d.month, 1, d.year)
            for d in days
        ],
        "published_dim_tag": [(key, tag) for tag, key in tag_keys.items()]
        + [(3, None), (500, "c#")],
        "published_fact_question": [
            (*row, *[timestamp and timestamp.date() for timestamp in row[1:4]], "Open")
            for row in questions
        ],
        "published_fact_question_tag": [
            (id_, rng.choice([None, 500, 900, *[tag_keys[tag]] * 20]))
            for id_, tag in tags
        ],
    }
    return {
        name: _shuffle_with_positions(rng, rows[1:] + rows[1:3])
        for name, rows in tables.items()
    }


def _shuffle_with_positions(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    numbered = [(position * 3 - 50, *row) for position, row in enumerate(rows)]
    return rng.sample(numbered, len(numbered))


def _make_change_feed(
    rng: random.Random, rows: list[tuple], get_event_time
) -> list[tuple]:
    changes = []
    for change_id, row in zip(rng.sample(range(-50, 5000), len(rows)), rows):
        changed_at = get_event_time(row)
        delay = rng.choice([*_GAPS, timedelta(seconds=-1), timedelta(days=400)])
        changes.append((change_id, changed_at, changed_at + delay, *row))
    deliveries = changes + rng.choices(changes, k=30) + changes[:1] * 30
    return rng.sample(deliveries, len(deliveries))


def _format_csv_field(value: object) -> str:
    if value is None:
        return ""
    text = f"{value:%Y-%m-%dT%H:%M:%SZ}" if hasattr(value, "year") else str(value)
    return '"' + text.replace('"', '""') + '"' if set(text) & set(',"') else text


def _make_archives(rng: random.Random, header: str, rows: list[tuple]) -> list[tuple]:
    paths = ["b.zip", "B.zip", "\U0001f9ea.zip", "\uff5e.zip"]
    lines_by_path = {path: [header] for path in [*paths, "only-header.zip"]}
    for row in rows:
        line = ",".join(map(_format_csv_field, row))
        lines_by_path[rng.choice(paths)] += [line, *rng.choice([[], [], ["", header]])]
    return [
        (
            path,
            build_zip_archive(
                rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n"])
            ),
        )
        for path, lines in lines_by_path.items()
    ]


def _make_csv_lines(rng: random.Random, header: str, valid_line: str) -> list[tuple]:
    fields = valid_line.split(",")
    lines = [header, "", valid_line, valid_line, valid_line + ",", ",", " "]
    lines += ['"a",' * 20_000, '1,"' + '""' * 20_000 + '"']
    for position in range(len(fields)):
        before, after = fields[:position], fields[position + 1 :]
        lines += [
            ",".join([*before, edge_case, *after]) for edge_case in _EDGE_CASE_FIELDS
        ]
    lines += [
        ",".join(rng.choices(_EDGE_CASE_FIELDS, k=len(fields))) for _ in range(100)
    ]
    file_lines = [(f"file{rng.randrange(150)}.csv", line) for line in lines]
    return _shuffle_with_positions(rng, [*file_lines, ("only-header.csv", header)])
