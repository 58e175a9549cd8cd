"""Mixing sources to target weights by iterative proportional fitting.

Documents fall into cells of equal source, language and topic.  Only the
cells' token counts are raked: one dimension after another, every cell's
sampling probability is scaled until the expected tokens of each source,
language and topic meet their targets, never above 1.  A document then stays
when a hash of its row falls below its cell's probability, so a draw can be
repeated and doesn't depend on how rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from suiro.llm.storage import row_key, stored
from suiro.sources.tables import scan

TOPICS = 16


def token_count(text: Column) -> Column:
    """White-space separated tokens of a text; a null or blank one has none."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), r"^\s+|\s+$", "")
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, r"\s+"))).cast("long")


def topic(text: Column, topics: int = TOPICS) -> Column:
    """A topic number for tables without topics: the group of the text's longest word.

    Long words carry the subject.  Ties go to the first in code-point order;
    a text without letters has topic -1.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), F.lit(0))
    longest = F.array_max(F.transform(words, lambda w: F.struct(F.length(w).alias("size"), w.alias("word"))))["word"]
    return F.coalesce(F.pmod(F.xxhash64(longest), F.lit(topics)), F.lit(-1)).cast("int")


def tempered_targets(cells: DataFrame, dimension: str, budget: Column | float, power: float) -> DataFrame:
    """Token targets per value of ``dimension``: shares of the tokens there are, raised to ``power``, of ``budget``."""
    sums = cells.groupBy(dimension).agg(F.sum("tokens").alias("tokens"))
    raised = sums.withColumn("raised", F.pow(F.col("tokens"), power))
    total = raised.agg(F.sum("raised").alias("all_raised"), F.sum("tokens").alias("all_tokens"))
    share = F.col("raised") / F.col("all_raised") * F.col("all_tokens") * budget
    return raised.join(F.broadcast(total)).select(dimension, share.alias("target"))


def rake(
    cells: DataFrame, targets: Mapping[str, DataFrame], tolerance: float = 0.01, most_rounds: int = 12
) -> DataFrame:
    """Cells with a sampling probability ``p`` that brings each dimension to its token targets.

    ``cells`` has the dimensions and ``tokens``; ``targets`` maps a dimension
    to a table of its values and their ``target``.  A value without a target
    is left out of the mix.  Targets above what there is give all of it.
    Stops when a round moves the probabilities by less than ``tolerance`` of the tokens.
    """
    fitted = cells.withColumn("p", F.lit(1.0))
    for _ in range(most_rounds):
        before = fitted.select(*targets, F.col("p").alias("was"))
        for dimension, wanted in targets.items():
            expected = fitted.groupBy(F.col(dimension).alias("value")).agg(F.sum(F.col("tokens") * F.col("p")).alias("expected"))
            wanted = wanted.select(F.col(dimension).alias("wanted_value"), "target")
            factors = expected.join(wanted, expected["value"].eqNullSafe(wanted["wanted_value"]), "left").select(
                "value",
                F.when(F.col("target").isNull(), 0.0)
                .when(F.col("expected") > 0, F.col("target") / F.col("expected"))
                .otherwise(1.0)
                .alias("factor"),
            )
            fitted = (
                fitted.join(factors, fitted[dimension].eqNullSafe(factors["value"]))
                .withColumn("p", F.least(F.lit(1.0), F.col("p") * F.col("factor")))
                .drop("value", "factor")
            )
        fitted = stored(fitted, "raked")
        same = [fitted[d].eqNullSafe(before[d]) for d in targets]
        moved = fitted.join(before, same).agg(
            F.sum(F.abs(F.col("p") - F.col("was")) * F.col("tokens")) / F.greatest(F.sum("tokens"), F.lit(1))
        )
        if (moved.first()[0] or 0.0) < tolerance:
            break
    return fitted


def mix(
    docs: DataFrame,
    dimensions: Sequence[str] = ("source", "lang", "topic"),
    id_col: str = "doc_id",
    text_col: str = "text",
    budget: float = 0.6,
    power: float = 0.7,
    seed: int = 11,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """A sample of ``docs`` with ``topic``, ``tokens`` and the ``p`` each document was drawn with.

    Columns of these names in ``docs`` stay as they are.  ``columns`` names the
    columns of ``docs`` to return, all by default; leave the text out where it
    isn't needed, as the measured rows are stored once between the two passes.

    The sample aims at ``budget`` of all tokens.  Within each dimension, shares
    follow those in ``docs`` raised to ``power``, which lifts small sources,
    languages and topics.  A dimension that ``docs`` lacks is derived from the
    text by :func:`topic`.  Null is a value of its own in each dimension.  Documents without
    tokens weigh nothing and follow their cell; rows repeated with the same
    identifier and text stay or go together.
    """
    made = {"__tokens": token_count(F.col(text_col))}
    made |= {f"__{d}": F.col(d) if d in docs.columns else topic(F.col(text_col)) for d in dimensions}
    made["__draw"] = F.pmod(F.xxhash64(F.lit(seed), row_key(id_col, text_col)), F.lit(1 << 40)) / float(1 << 40)
    kept = docs.columns if columns is None else list(columns)
    counted = stored(docs.select(*kept, *(made_as.alias(name) for name, made_as in made.items())), "counted")
    named = [f"__{d}" for d in dimensions]
    cells = stored(counted.groupBy(*named).agg(F.sum("__tokens").alias("tokens")), "cells")
    fitted = rake(cells, {d: tempered_targets(cells, d, budget, power) for d in named})
    chances = fitted.select(*(F.col(d).alias(f"{d}__cell") for d in named), F.col("p").alias("__p"))
    same = [counted[d].eqNullSafe(chances[f"{d}__cell"]) for d in named]
    new = [c for c in (*dimensions, "tokens", "p") if c not in docs.columns]
    drawn = counted.join(chances, same).where(F.col("__draw") < F.col("__p"))
    return drawn.select(*kept, *(F.col(f"__{c}").alias(c) for c in new))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents sampled to flattened shares of source, language and topic."""
    docs = scan(spark, root, "documents", ["doc_id", "text", "lang", "source"])
    return mix(docs, columns=["doc_id", "source", "lang"]).select("doc_id", "source", "lang", "topic", "tokens", "p")
