"""Removal of passages that repeat across a corpus, found by windows of consecutive lines and parts of long lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obralens.llm.columns import let, quoted, row_key


# A unit ends with its line, after a sentence with no other sentence end in its last 20 characters (so initials and
# abbreviations don't count), or at the last word end within 100 characters. Only the text nearby decides where a
# sentence ends, so a passage falls into the same units wherever it stands.
UNIT = (r"(?s)\s*+\S.{0,99}?(?:\s*\z|(?<=[.!?])(?<=[^.!?]{20}.)(?=\s)|(?<=[\u3002\uFF01\uFF1F]))"
        r"|\s*+\S.{0,99}(?=\s)|\s*+\S.{0,99}|\s+|^\z")


def _units(text: Column) -> Column:
    """The units of all lines in order: number of the line, place in it, and text with the white space before it."""
    return F.flatten(F.transform(F.split(text, "\n"), lambda line, i: F.transform(
        F.regexp_extract_all(line, F.lit(UNIT), F.lit(0)),
        lambda unit, k: F.struct(i.alias("line"), k.alias("place"), unit.alias("text")))))


def _unit_hashes(units: Column) -> Column:
    """Place and hash of every unit that has a word, ignoring case and the amount of white space."""
    plain = F.transform(units, lambda unit, i: F.struct(
        i.alias("at"), F.trim(F.regexp_replace(F.lower(unit["text"]), "[\\x20\\x09-\\x0D]+", " ")).alias("text")))
    filled = F.filter(plain, lambda x: x["text"] != "")
    return F.transform(filled, lambda x: F.struct(x["at"].alias("at"), F.xxhash64(x["text"]).alias("h")))


def _joined(units: Column) -> Column:
    """Text of the units that are left; one that now begins its line loses the white space before it."""
    def part(unit: Column, i: Column) -> Column:
        begins = (i == 0) | (unit["line"] != units[F.greatest(i - 1, F.lit(0))]["line"])
        own = F.when(begins & (unit["place"] > 0), F.ltrim(unit["text"])).otherwise(unit["text"])
        return F.concat(F.when(begins & (i > 0), "\n").otherwise(""), own)

    return F.array_join(F.transform(units, part), "")


def drop_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          window: int = 3) -> DataFrame:
    """Cut every later occurrence of a run of ``window`` units out of the texts.

    A unit is a line or, in a long line, a sentence or up to 100 characters of
    one, so a passage is also found within a line.  The first occurrence, by id
    and then by place in the text, stays.  A unit goes when any repeated window
    covers it, so a longer repeated passage goes as a whole.  Units are compared
    without case and spacing, and blank lines don't count, though those inside
    a removed passage go with it.

    Returns all rows and columns with the text shortened, ``n_lines``, and
    ``n_removed_lines``, the lines of which nothing is left.  Null texts stay
    null with no lines; texts shorter than a window stay as they are; rows that
    repeat an id and text count as one document; an input column with the name
    of a count is replaced.
    """
    text = quoted(text_col)
    keyed = docs.select(F.struct(*[quoted(c) for c in docs.columns]).alias("row"),
                        quoted(id_col).alias("id"), row_key(id_col, text_col).alias("key"), text.alias("text"))

    def windows(units: Column) -> Column:
        return F.when(F.size(units) >= window, F.transform(F.sequence(F.lit(0), F.size(units) - window), lambda i: F.struct(
            F.struct(units[i]["at"].alias("start"), units[i + (window - 1)]["at"].alias("end")).alias("span"),
            F.xxhash64(*[units[i + k]["h"] for k in range(window)]).alias("h"))))

    # Both uses below read all columns, so that the windows are computed and dealt out once.
    found = keyed.select("id", "key", F.inline(let(_unit_hashes(_units(F.col("text"))), windows))).repartition("h")
    place = F.struct("id", "key", "span")
    first = (found.groupBy("h").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .filter("first != last").select("h", "first"))
    later = found.join(first, "h").filter(~place.eqNullSafe(F.col("first")))
    covered = (later.groupBy("key").agg(F.collect_set("span").alias("spans"))
               .select("key", F.array_distinct(F.flatten(
                   F.transform("spans", lambda s: F.sequence(s["start"], s["end"])))).alias("gone")))

    def shortened(units: Column) -> Column:
        left = F.transform(F.array_except(F.sequence(F.lit(0), F.size(units) - 1), "gone"), lambda i: units[i])
        return let(left, lambda x: F.struct(
            _joined(x).alias("text"), F.size(F.array_distinct(F.transform(x, lambda unit: unit["line"]))).alias("n_lines")))

    n_lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0))
    joined = (keyed.join(covered, "key", "left")
              .select("row", n_lines.alias("n_lines"),
                      F.when(F.col("gone").isNotNull(), let(_units(F.col("text")), shortened)).alias("cut"))
              .select("row", "n_lines", F.when(F.col("cut").isNull(), F.col("row")[text_col])
                      .otherwise(F.col("cut")["text"]).alias("new_text"),
                      F.when(F.col("cut").isNull(), 0).otherwise(F.col("n_lines") - F.col("cut")["n_lines"])
                      .alias("n_removed_lines")))
    same = [F.col("new_text").alias(c) if c == text_col else F.col("row")[c].alias(c)
            for c in docs.columns if c.lower() not in ("n_lines", "n_removed_lines")]
    return joined.select(*same, F.greatest("n_lines", F.lit(0)).alias("n_lines"), "n_removed_lines")
