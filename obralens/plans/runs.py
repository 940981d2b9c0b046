"""Jobs over run requests, captures and captured pages.

Each job takes a SparkSession and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obralens.operators import captures, pages, profiles, requests
from obralens.sources.tables import Tables


def resolve_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.resolve_requests(Tables(spark, tables_dir).run_requests)


def select_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return requests.select_sources(t.run_requests, t.publishers)


def unknown_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return requests.unknown_sources(t.run_requests, t.publishers)


def reference_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.reference_period(Tables(spark, tables_dir).run_requests)


def scan_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return captures.scan_captures(Tables(spark, tables_dir).captures)


def catalogue_raw_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return captures.catalogue_raw_documents(Tables(spark, tables_dir).captures)


def match_document_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return captures.match_document_response(t.captures, t.publishers)


def capture_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return captures.capture_coverage(Tables(spark, tables_dir).captures)


def source_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.source_profiles(Tables(spark, tables_dir).publishers)


def period_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.period_mentions(Tables(spark, tables_dir).captures)


def latest_mentioned_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    pubs = t.publishers.filter("latest_rule = 'mentions'").select("source_id")
    caps = t.captures.join(pubs, "source_id", "left_semi")
    return pages.latest_mentioned_period(caps)


def resolve_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pages.resolve_urls(t.captures, t.publishers)
