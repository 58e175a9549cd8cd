"""Order-sensitive fingerprints of documents: Order MinHash in DataFrame code.

A text's k-mers are runs of ``k`` words, numbered by occurrence, so that a
repeated k-mer counts as often as it occurs.  Hashes of the numbered k-mers
fall into buckets.  Each bucket selects its smallest few, taking what it lacks
from the next buckets, puts them back into text order and hashes that tuple
into one signature.  So short texts record their order too.  Texts at a small edit
distance keep most tuples; moved passages change the order and so the tuples,
which plain MinHash would not notice.

A k-mer is packed into one 64-bit number, hash above position, so that the
sorts are over plain numbers.  Positions take 26 bits (67 million words).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from suiro.llm.storage import row_key, stored
from suiro.sources.tables import scan

PLACE_BITS = 26
BUCKET_BITS = 5


def _fixed(df: DataFrame, drop: str | None = None, **made: Column) -> DataFrame:
    """``df`` with a column that later expressions read but never compute again.

    A generator of one row keeps the optimizer from copying the expression
    into each lambda that uses it.
    """
    ((name, column),) = made.items()
    kept = [c for c in df.columns if c not in (drop, name)]
    return df.select(*kept, F.explode(F.array(column)).alias(name))


def _place(packed: Column) -> Column:
    return packed.bitwiseAND((1 << PLACE_BITS) - 1)


def _hash(packed: Column) -> Column:
    return F.shiftright(packed, PLACE_BITS)


def _pack(hashed: Column, place: Column) -> Column:
    return F.shiftleft(hashed, PLACE_BITS).bitwiseOR(place.cast("long"))


def _bucket(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, 64 - BUCKET_BITS)


def fingerprint(df: DataFrame, text_col: str = "text", out: str = "fingerprint", k: int = 2, picked: int = 2) -> DataFrame:
    """``df`` with the fingerprint of ``text_col`` in ``out``.

    A fingerprint is a string of up to 32 entries, parted by dots: two hex
    digits for the bucket and six for its signature, in bucket order.  Equal
    texts have equal fingerprints.  Null counts as empty; an empty or blank
    text has one k-mer, the empty word.  Words are split at ASCII white space.
    """
    step = _fixed(df, __words=F.split(F.trim(F.coalesce(F.col(text_col), F.lit(""))), r"[\x20\x09-\x0D]+"))
    words = F.col("__words")
    kmers = F.transform(words, lambda w, i: _pack(F.xxhash64(w, *(F.get(words, i + n) for n in range(1, k))), i))
    step = _fixed(step, "__words", __kmers=F.sort_array(kmers))
    kmers = F.col("__kmers")
    # halving steps to find how far back a run of equal k-mers began
    halves = F.expr("transform(sequence(cast(ceil(log2(size(__kmers) + 1)) as int), 0, -1), b -> shiftleft(1, b))")

    def numbered(kmer: Column, i: Column) -> Column:
        def same(back: Column) -> Column:
            return (back <= i) & (_hash(F.get(kmers, i - back)) == _hash(kmer))

        run = F.aggregate(halves, F.lit(0), lambda back, half: F.when(same(back + half), back + half).otherwise(back))
        # a first occurrence keeps its hash, which leaves the array nearly sorted
        return F.when(same(F.lit(1)), _pack(F.xxhash64(_hash(kmer), run), _place(kmer))).otherwise(kmer)

    step = _fixed(step, "__kmers", __ranked=F.sort_array(F.transform(kmers, numbered)))
    ranked = F.col("__ranked")
    least = F.filter(ranked, lambda x, i: (i < picked) | (_bucket(F.get(ranked, i - picked)) != _bucket(x)))
    step = _fixed(step, "__ranked", __least=least)
    least = F.col("__least")
    # the last bucket goes on with the first
    step = _fixed(step, __round=F.concat(least, F.slice(least, 1, picked - 1)))

    def entry(x: Column, i: Column) -> Column:
        group = F.slice("__round", i + 1, picked)
        in_order = F.sort_array(F.transform(group, lambda y: F.struct(_place(y).alias("place"), _hash(y).alias("hash"))))
        signature = F.xxhash64(F.transform(in_order, lambda y: y["hash"]))
        first = (i == 0) | (_bucket(F.get(least, i - 1)) != _bucket(x))
        return F.when(first, F.concat(F.lpad(F.hex(_bucket(x)), 2, "0"), F.substring(F.lpad(F.hex(signature), 16, "0"), 1, 6)))

    entries = F.array_join(F.transform(least, entry), ".")
    return step.select(*df.columns, F.lower(entries).alias(out))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal signatures of two fingerprints, from 0 to 1."""
    left, right = F.split(a, r"\."), F.split(b, r"\.")
    return F.size(F.array_intersect(left, right)) / F.greatest(F.size(left), F.size(right))


def following(rows: DataFrame, id_col: str = "id", key_col: str = "key") -> DataFrame:
    """``(key, next_key)`` in descending order of identifier, the last row followed by the first.

    Rows are sorted by range, so each task orders its own range and only one
    row per range is looked at together.  Null identifiers come last; ties
    follow the key.  Repeated rows count once.
    """
    order = [F.col(id_col).desc_nulls_last(), F.col(key_col).desc()]
    ranges = stored(
        rows.select(id_col, key_col).distinct().repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges"
    )
    inside = Window.partitionBy("range").orderBy(*order)
    linked = ranges.select("range", key_col, F.lead(key_col).over(inside).alias("next"), F.row_number().over(inside).alias("place"))
    heads = linked.where("place = 1").select("range", F.col(key_col).alias("head"))  # one row per range
    across = Window.orderBy("range")
    all_heads = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.select("range", F.coalesce(F.lead("head").over(across), F.first("head").over(all_heads)).alias("next_head"))
    return linked.join(F.broadcast(heads), "range").select(key_col, F.coalesce("next", "next_head").alias("next_key"))


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of documents and of edited copies, and how alike they are.

    The edited copy has its last third replaced by the beginning of the next
    document in descending order of identifier.  Columns: ``id_col``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``.  A null text counts as empty.  Rows
    repeated with the same identifier and text come back once.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), row_key(id_col, text_col).alias("key")
    )
    sizes = texts.select("id", "key", F.char_length("text").alias("n_chars")).distinct()
    links = stored(sizes.join(following(sizes), "key"), "links")
    wanted = links.select(F.col("next_key").alias("key"), F.col("key").alias("for_key"), F.floor(F.col("n_chars") / 3).cast("int").alias("cut"))
    heads = texts.join(wanted, "key").select(F.col("for_key").alias("key"), "cut", F.expr("substring(text, 1, cut)").alias("head"))
    both = texts.join(heads.dropDuplicates(["key"]), "key").select(
        "key",
        F.explode(
            F.array(
                F.struct(F.lit(False).alias("edited"), F.col("text")),
                F.struct(
                    F.lit(True).alias("edited"),
                    F.expr("concat(substring(text, 1, char_length(text) - cut), head)").alias("text"),
                ),
            )
        ).alias("version"),
    )
    digested = both.select("key", "version.edited", "version.text", F.when(F.col("version.edited"), F.sha2("version.text", 256)).alias("sha"))
    prints = stored(fingerprint(digested).drop("text"), "prints").distinct()
    own = prints.where(~F.col("edited")).select("key", "fingerprint")
    edited = prints.where("edited").select("key", F.col("sha").alias("edited_sha256"), F.col("fingerprint").alias("edited_fingerprint"))
    after = own.select(F.col("key").alias("next_key"), F.col("fingerprint").alias("next_fingerprint"))
    return (
        links.join(own, "key")
        .join(edited, "key")
        .join(after, "next_key")
        .select(
            F.col("id").alias(id_col),
            F.col("n_chars").cast("long").alias("n_chars"),
            "edited_sha256",
            "fingerprint",
            "edited_fingerprint",
            likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of the stored documents and their likeness to edited copies and neighbours."""
    return edited_fingerprints(scan(spark, root, "documents", ["doc_id", "text"]))
