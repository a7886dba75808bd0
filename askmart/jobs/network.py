"""Jobs that analyze the tag co-occurrence graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askmart.network import centrality, communities, embeddings, itemsets, structure
from askmart.network.couse import CoUse
from askmart.sources.tables import read_table


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most frequently co-occurring tags for each tag."""
    return structure.related_tags(_build_cooccurrence(spark, data_dir))


def tag_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tags into families: connected components linked by strong co-occurrence."""
    return structure.tag_families(_build_cooccurrence(spark, data_dir))


def tag_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign specific tags to broader parent tags for roll-up reporting."""
    return structure.tag_hierarchy(_build_cooccurrence(spark, data_dir))


def tag_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tags by PageRank centrality in the co-occurrence graph."""
    return centrality.pagerank(_build_cooccurrence(spark, data_dir))


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of two to five tags."""
    return itemsets.frequent_sets(_build_cooccurrence(spark, data_dir))


def approx_frequent_tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent tag pairs (heavy hitters) with a bounded number of counters."""
    return itemsets.heavy_pairs(_build_cooccurrence(spark, data_dir))


def tag_topic_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all tags into topics using community detection on the co-occurrence graph."""
    return communities.topic_communities(_build_cooccurrence(spark, data_dir))


def tag_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn tag embeddings from co-occurrence to find near-synonyms and related topics."""
    return embeddings.tag_embeddings(_build_cooccurrence(spark, data_dir))


def _build_cooccurrence(spark: SparkSession, data_dir: str) -> CoUse:
    return CoUse(read_table(spark, data_dir, "question_tags"))
