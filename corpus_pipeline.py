"""From raw documents to packed training sequences, in five stages.

``run`` applies the stages to the documents of a table folder.  Each stage
takes all that the one before has kept, and its result is a Parquet table in
the shared checkpoint folder, so a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obralens.llm import line_frequency, line_windows, packing, simhash, toxicity
from obralens.llm.columns import held_out, quoted, read
from obralens.llm.tables import written

MOST_TOXIC = 0.7


def _aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage works on; the others wait in ``rest``, where no result can take their name."""
    rest = [quoted(c) for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*rest, F.lit(0).alias("_")).alias("rest"))


def _back(result: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` with the stage's texts, whose length is counted anew."""
    columns = {c: F.col("rest")[c] for c in docs.columns} | {c: F.col(c) for c in used}
    if "n_chars" in columns:
        same = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("text").isNull(), columns["n_chars"]).otherwise(same)
    return result.select(*[columns[c].alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't find toxic."""
    model = toxicity.train_toxicity(docs, read(spark, sf_dir, "labels").filter(~held_out("doc_id", 3, 1)))
    return docs.filter(toxicity.probability_of(spark, model)(F.col("text")) < MOST_TOXIC)


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their source's template lines."""
    judged = line_frequency.apply_quality_rules(_aside(docs, "text", "source"))
    return _back(judged.filter("kept"), docs, "text", "source")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one holds."""
    return _back(line_windows.drop_repeated_windows(_aside(docs, "doc_id", "text")), docs, "doc_id", "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id, then the smallest hash of its text.

    Rows are told apart by id and text.  So a row that repeats another goes, and
    where an id repeats with two texts, only a text that is a copy goes.  A
    document without an id stays if no other of its group has one.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("same"))
    found = simhash.near_duplicates(docs.select(row.alias("row"), "text"), id_col="row")
    rows = written(found.groupBy("row").agg(F.count("*").alias("n"), F.first("component_id").alias("first")), "near-copies")
    keyed = docs.select(F.struct(*[quoted(c) for c in docs.columns]).alias("doc"), row.alias("row"))
    once = keyed.join(rows.filter("n > 1 or row != first").select("row"), "row", "left_anti")
    repeated = keyed.join(rows.filter("n > 1 and row = first").select("row"), "row", "left_semi").dropDuplicates(["row"])
    return once.select("doc.*").union(repeated.select("doc.*"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return packing.pack_documents(docs.select("doc_id", "text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", apply_rules),
    ("line dedup", cut_repeated_passages),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of the documents that all stages keep."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
