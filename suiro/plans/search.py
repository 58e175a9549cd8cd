"""Search jobs: recency-filtered exact vector search and recommendations.

The vector collection is a table ``(id, title, published_at, embedding,
batch_id)``.  Searches see only items published strictly after
``as_of - n_days_ago`` days (no upper bound).  Equal query vectors get equal
hits, so every search runs once per distinct query and is joined back to
the requests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from suiro.functions.embed import with_bigram_embedding
from suiro.functions.jsonfn import document_titles, hit_titles, hits_to_json, result_ids
from suiro.functions.text import profile_query, trim_query
from suiro.functions.timefn import epoch_seconds, epoch_to_iso as iso_text, utc
from suiro.operators import cdc, knn, learned
from suiro.operators.ranking import global_row_number
from suiro.plans import users
from suiro.plans.common import AS_OF, N_DAYS_AGO, N_HITS
from suiro.session import checkpointed, pin_utc
from suiro.sources import tables


def vectors(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return tables.scan(spark, root, "news_vectors")


def recency_cutoff(as_of: dt.datetime = AS_OF, n_days_ago: int = N_DAYS_AGO) -> int:
    return epoch_seconds(as_of) - n_days_ago * 86_400


def recent(items: DataFrame, as_of: dt.datetime = AS_OF, n_days_ago: int = N_DAYS_AGO) -> DataFrame:
    """Items published strictly after the cutoff (pushed into the Parquet scan)."""
    return items.where(F.col("published_at") > F.lit(recency_cutoff(as_of, n_days_ago)))


def recent_items(spark: SparkSession, root: str) -> DataFrame:
    """Collection items inside the recency window."""
    return recent(vectors(spark, root)).select("id", "title", "published_at", "batch_id")


def epoch_to_iso(spark: SparkSession, root: str) -> DataFrame:
    """Publication times as ``yyyy-MM-ddTHH:mm:ss`` UTC text."""
    return vectors(spark, root).select("id", iso_text("published_at").alias("published_iso"))


def snapshot(items: DataFrame, version: int | None = None) -> DataFrame:
    """The collection as of batch ``version``; ``None`` is the latest batch (all rows)."""
    return items if version is None else items.where(F.col("batch_id") <= F.lit(version))


def vector_snapshot(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The collection pinned at a published batch."""
    return snapshot(vectors(spark, root), version).select("id", "title", "published_at", "embedding", "batch_id")


def embed_titles(spark: SparkSession, root: str) -> DataFrame:
    """Every stored title embedded with the hashed-bigram embedder."""
    return with_bigram_embedding(vectors(spark, root).select("id", "title"), "title").select("id", "embedding")


def embed_titles_hosted_model(spark: SparkSession, root: str) -> DataFrame:
    """Every title and search query in the learned model's space.

    ``embedding`` is the stored vector where there is one, else that of a map
    learned from the stored ones.  ``agreement`` is the cosine between both
    where both exist; rows marked ``held_out``, a fifth of all texts, took no
    part in learning, so theirs tells how good the map is.
    """
    titles = vectors(spark, root).select(F.lit("title").alias("kind"), "id", F.col("title").alias("text"), F.col("embedding").alias("stored"))
    requests = tables.scan(spark, root, "search_requests", ["request_id", "query", "query_embedding"])
    asked = requests.select(
        F.lit("query").alias("kind"), F.col("request_id").cast("string").alias("id"), F.col("query").alias("text"), F.col("query_embedding").alias("stored")
    )
    held_out = F.coalesce(F.crc32("text") % 5 == 0, F.lit(False))
    texts = titles.unionByName(asked).withColumn("held_out", held_out)
    mapped = learned.embed(texts, "text", learned.fit(texts.where(~held_out), "text", "stored"))

    def dot(a: str, b: str):
        return F.aggregate(F.zip_with(a, b, lambda u, v: u.cast("double") * v.cast("double")), F.lit(0.0), lambda total, x: total + x)

    length = F.nullif(F.sqrt(dot("stored", "stored")), F.lit(0.0))
    return mapped.select(
        "kind", "id", F.coalesce("stored", "mapped").alias("embedding"), "held_out", (dot("stored", "mapped") / length).alias("agreement")
    )


def search(items: DataFrame, q: list[float], n: int = N_HITS, as_of: dt.datetime = AS_OF, n_days_ago: int = N_DAYS_AGO) -> DataFrame:
    """One ad hoc search: the ``n`` nearest recent items to vector ``q``.

    The distance is a JVM expression over each candidate; a distributed
    top-``n`` (``TakeOrderedAndProject``) picks the hits.
    """
    qv = F.array(*[F.lit(float(v)).cast("float") for v in q])
    scored = recent(items, as_of, n_days_ago).select(
        "id", "title", "published_at", knn.squared_distance(F.col("embedding"), qv).alias("distance")
    )
    top = scored.orderBy("distance", "id").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy("distance", "id")).cast("int").alias("rank"),
        "id",
        "title",
        iso_text("published_at").alias("publishedAt"),
        "distance",
    )


def vector_search_topk(spark: SparkSession, root: str) -> DataFrame:
    """Search with the query vector of the earliest logged request that has one."""
    pin_utc(spark)
    requests = tables.scan(spark, root, "search_requests", ["request_id", "query_embedding"])
    first = requests.where(F.col("query_embedding").isNotNull()).orderBy("request_id").select("query_embedding").first()
    q = list(first["query_embedding"]) if first else [0.0] * 64
    return search(vectors(spark, root), q)


# --------------------------------------------------------------- kNN joins


def _request_hits(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(requests, recent items, hits per distinct query embedding)."""
    pin_utc(spark)
    requests = tables.scan(spark, root, "search_requests")
    items = recent(vectors(spark, root), as_of)
    distinct = requests.where(F.col("query_embedding").isNotNull()).select("query_embedding").distinct()
    hits = knn.knn_join(distinct, items, N_HITS, "query_embedding", "query_embedding")
    return requests, items, hits


def knn_join(spark: SparkSession, root: str) -> DataFrame:
    """The three nearest recent articles for every logged search request."""
    requests, _, hits = _request_hits(spark, root)
    return requests.select("request_id", "query_embedding").join(hits, "query_embedding").select(
        "request_id", "rank", "id", "distance"
    )


def approx_knn_join(spark: SparkSession, root: str) -> DataFrame:
    """Hits for callers that accept approximate search: exact ones, as skipping clusters loses none."""
    return knn_join(spark, root)


def hits_as_json(hits: DataFrame, items: DataFrame, key: str) -> DataFrame:
    """``(key, result)``: each key's hits as a JSON array in rank order."""
    described = hits.join(items.select("id", "title", "published_at"), "id").select(
        key,
        F.struct(
            F.col("rank"),
            F.col("id"),
            F.col("title"),
            iso_text("published_at").alias("publishedAt"),
            F.col("distance"),
        ).alias("_h"),
    )
    ordered = F.transform(
        F.array_sort(F.collect_list("_h")),
        lambda h: F.struct(h["id"].alias("id"), h["title"].alias("title"), h["publishedAt"].alias("publishedAt"), h["distance"].alias("distance")),
    )
    return described.groupBy(key).agg(hits_to_json(ordered).alias("result"))


def semantic_search_column(spark: SparkSession, root: str) -> DataFrame:
    """Every request with its nearest recent articles as JSON (null without a vector)."""
    requests, items, hits = _request_hits(spark, root)
    results = hits_as_json(hits, items, "query_embedding")
    return requests.join(results, "query_embedding", "left").select(
        "request_id",
        "query",
        F.when(F.col("query_embedding").isNotNull(), F.coalesce("result", F.lit("[]"))).alias("result"),
    )


def related_articles(spark: SparkSession, root: str) -> DataFrame:
    """For every recent article, the three most similar other recent articles."""
    items = recent(vectors(spark, root))
    hits = knn.knn_join(items.select(F.col("id").alias("article"), "embedding"), items, N_HITS, "article", "embedding", exclude_self=True)
    return hits.select(F.col("article").alias("id"), "rank", F.col("id").alias("neighbor_id"), "distance")


def query_demand(spark: SparkSession, root: str) -> DataFrame:
    """Demand per distinct normalised query text, so each is searched once."""
    pin_utc(spark)
    requests = tables.scan(spark, root, "search_requests", ["query", "user_id", "requested_at"])
    return (
        requests.where(F.col("query").isNotNull())
        .groupBy(trim_query("query").alias("query"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("user_id").alias("users"),
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
        )
    )


FIRST_PUBLICATION = utc("2024-01-02T00:00:00Z")


def replay(requests: DataFrame, collection: DataFrame, n: int = N_HITS, n_days_ago: int = N_DAYS_AGO) -> DataFrame:
    """What each logged search found in the collection published at its time.

    Batch ``b`` of the collection was published ``b`` days after
    ``FIRST_PUBLICATION``.  A search sees the latest version published by then
    and, in it, items published within the ``n_days_ago`` days before the
    search or later.  Later batches never change the hits of earlier searches.
    """
    spark = requests.sparkSession
    batches = sorted(r[0] for r in collection.select("batch_id").distinct().collect())  # one per publication
    asked = F.unix_micros("requested_at")
    day = F.floor((asked - epoch_seconds(FIRST_PUBLICATION) * 1_000_000) / (86_400 * 1_000_000))
    current, versions = None, []
    for number in range(batches[0], batches[-1] + 1) if batches else ():
        current = number if number in set(batches) else current
        versions.append((number, current))
    published = F.broadcast(spark.createDataFrame(versions, "_day bigint, version bigint"))
    timed = (
        requests.select("request_id", "query_embedding", F.least(day, F.lit(batches[-1] if batches else 0)).alias("_day"), asked.alias("_asked"))
        .join(published, "_day")
        # whole seconds: an item is later than a fraction if it is later than its floor
        .withColumn("after", F.floor(F.col("_asked") / 1_000_000) - n_days_ago * 86_400)
    )
    return knn.knn_as_of(timed, collection, n, "request_id", "query_embedding").select("request_id", "rank", "version", "id", "distance")


def search_replay(spark: SparkSession, root: str) -> DataFrame:
    """Replay every logged search against the collection as it was published then."""
    pin_utc(spark)
    return replay(tables.scan(spark, root, "search_requests", ["request_id", "requested_at", "query_embedding"]), vectors(spark, root))


# ----------------------------------------------------------- popularity


def _ranked_titles(titles: DataFrame) -> DataFrame:
    counts = titles.groupBy("title").agg(F.count(F.lit(1)).alias("count"))
    return global_row_number(counts, [F.desc("count"), F.asc("title")], "rank").select("title", "count", "rank")


def recommendation_log(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return tables.scan(spark, root, "recommendation_log", ["result"])


def title_popularity(spark: SparkSession, root: str) -> DataFrame:
    """How often each title was recommended, from raw search responses, ranked."""
    titles = recommendation_log(spark, root).select(F.explode(document_titles("result")).alias("title"))
    return _ranked_titles(titles)


def title_popularity_hits(spark: SparkSession, root: str) -> DataFrame:
    """How often each title was recommended, from hit arrays, ranked."""
    titles = recommendation_log(spark, root).select(F.explode(hit_titles("result")).alias("title"))
    return _ranked_titles(titles)


def approx_title_topk(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most recommended titles with counts (exact counts, distributed top-k)."""
    titles = recommendation_log(spark, root).select(F.explode(hit_titles("result")).alias("title"))
    counts = titles.groupBy("title").agg(F.count(F.lit(1)).alias("estimate"))
    return counts.orderBy(F.desc("estimate"), F.asc("title")).limit(k)


def recommendation_drift(spark: SparkSession, root: str) -> DataFrame:
    """How often a user's recommended articles change between stored runs.

    Per user, results that parse (either stored shape) are ordered by
    ``created_at``; a change is a run whose set of article ids differs from
    the previous run's.  Rows without a user are left out.  Each window
    holds one user's runs only.
    """
    log = tables.scan(spark, root, "recommendation_log", ["user_id", "result", "created_at"])
    runs = log.where(F.col("user_id").isNotNull()).select(
        "user_id", "created_at", "result", result_ids("result").alias("_ids")
    ).where(F.col("_ids").isNotNull())
    w = Window.partitionBy("user_id").orderBy("created_at", "result")
    with_prev = runs.withColumn("_prev", F.lag("_ids").over(w))
    return with_prev.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("_ids"))).cast("bigint").alias("changes"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


# ------------------------------------------------------- recommendations


def recommend(
    queries: DataFrame, query_col: str, items: DataFrame, n: int = N_HITS, embed=with_bigram_embedding
) -> DataFrame:
    """``(query_col, result)`` for each distinct query text.

    Query texts and item titles are embedded with ``embed`` (a function
    ``(df, text_col, out_col) -> df``; the hashed-bigram embedder by default);
    the result is the JSON of the ``n`` nearest items (null without a vector).
    """
    distinct = embed(queries.select(query_col).distinct(), query_col, "_v")
    embedded_items = embed(items.select("id", "title", "published_at"), "title", "embedding")
    return nearest_as_json(distinct, query_col, "_v", embedded_items, n)


def nearest_as_json(queries: DataFrame, key: str, vector: str, items: DataFrame, n: int = N_HITS) -> DataFrame:
    """``(key, result)``: the JSON of the ``n`` nearest embedded items per query; null without a vector."""
    hits = knn.knn_join(queries.where(F.col(key).isNotNull()), items, n, key, vector)
    return queries.join(hits_as_json(hits, items, key), key, "left").select(
        key, F.when(F.col(vector).isNotNull(), F.coalesce("result", F.lit("[]"))).alias("result")
    )


def _recommendations(spark: SparkSession, root: str, current_only: bool) -> DataFrame:
    history = users.users_history_frame(spark, root)
    if current_only:
        history = cdc.current_rows(history)
    profiles = checkpointed(history.select(F.col("id").alias("user_id"), profile_query().alias("query")))
    results = recommend(profiles, "query", recent(vectors(spark, root)))
    return profiles.join(results, "query", "left").select("user_id", "query", "result")


def news_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Recommendations for every user version (the stored table is replaced)."""
    recs = _recommendations(spark, root, current_only=False)
    return tables.publish(recs, "news_recommendations")


def news_recommendations_current(spark: SparkSession, root: str) -> DataFrame:
    """Recommendations for current users only (closed and deleted versions skipped)."""
    return _recommendations(spark, root, current_only=True)


def user_news_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Recommendations per current SCD1 user from gender, location and category."""
    current = users.users_current_frame(spark, root)
    profiles = current.select(profile_query(band=None).alias("query"))
    results = recommend(profiles, "query", recent(vectors(spark, root)))
    recs = profiles.join(results, "query", "left").select("query", F.col("result").alias("recommendations"))
    return tables.publish(recs, "user_news_recommendations")


def news_recommendations_hosted_model(spark: SparkSession, root: str) -> DataFrame:
    """Recommendations for every user version with learned embeddings.

    Titles use the collection's vectors, profile texts those of
    ``profile_vectors``; a text without a vector gets a null result.  The
    stored ``news_recommendations`` table is replaced.
    """
    history = users.users_history_frame(spark, root)
    profiles = checkpointed(history.select(F.col("id").alias("user_id"), profile_query().alias("query")))
    known = tables.scan(spark, root, "profile_vectors").withColumnRenamed("text", "query").dropDuplicates(["query"])
    embedded = checkpointed(profiles.select("query").distinct().join(known, "query"))
    items = recent(vectors(spark, root))
    hits = hits_as_json(knn.knn_join(embedded, items, N_HITS, "query", "embedding"), items, "query")
    results = embedded.select("query").join(hits, "query", "left").select("query", F.coalesce("result", F.lit("[]")).alias("result"))
    return tables.publish(profiles.join(results, "query", "left").select("user_id", "query", "result"), "news_recommendations")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, session zone UTC), used by the tests.  The recency
# cutoff of the defaults is 1711648800 (2024-03-31T18:00:00Z minus 3 days).

RECENT_ITEMS_SQL = "SELECT id, title, published_at, batch_id FROM news_vectors WHERE published_at > 1711648800"

EPOCH_TO_ISO_SQL = (
    "SELECT id, strftime(timezone('UTC', to_timestamp(published_at)), '%Y-%m-%dT%H:%M:%S') AS published_iso "
    "FROM news_vectors"
)

VECTOR_SNAPSHOT_SQL = "SELECT id, title, published_at, embedding, batch_id FROM news_vectors"

QUERY_DEMAND_SQL = r"""
SELECT regexp_replace(query, '^[ \t\x{3000}]+|[ \t\x{3000}]+$', '', 'g') AS query,
       count(*) AS requests, count(DISTINCT user_id) AS users,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM search_requests WHERE query IS NOT NULL GROUP BY 1"""

_PAIR_DISTANCES = """
list_sum(list_transform(list_zip({a}, {b}),
  lambda x: (CAST(x[1] AS DOUBLE) - CAST(x[2] AS DOUBLE)) * (CAST(x[1] AS DOUBLE) - CAST(x[2] AS DOUBLE))))"""

KNN_JOIN_SQL = (
    """
WITH items AS (SELECT id, embedding FROM news_vectors WHERE published_at > 1711648800),
requests AS (SELECT request_id, query_embedding FROM search_requests WHERE query_embedding IS NOT NULL),
scored AS (
  SELECT r.request_id, i.id, """
    + _PAIR_DISTANCES.format(a="r.query_embedding", b="i.embedding")
    + """ AS distance
  FROM requests r CROSS JOIN items i)
SELECT request_id, CAST(rank AS INTEGER) AS rank, id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, id) AS rank FROM scored)
WHERE rank <= 3"""
)

SEARCH_REPLAY_SQL = (
    """
WITH requests AS (
  SELECT request_id, requested_at, query_embedding,
         (SELECT max(batch_id) FROM news_vectors
          WHERE TIMESTAMPTZ '2024-01-02 00:00:00+00' + batch_id * INTERVAL 24 HOURS <= requested_at) AS version
  FROM search_requests WHERE query_embedding IS NOT NULL),
scored AS (
  SELECT r.request_id, r.version, i.id, """
    + _PAIR_DISTANCES.format(a="r.query_embedding", b="i.embedding")
    + """ AS distance
  FROM requests r JOIN news_vectors i
    ON i.batch_id <= r.version AND i.published_at > epoch(r.requested_at) - 3 * 86400)
SELECT request_id, CAST(rank AS INTEGER) AS rank, version, id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, id) AS rank FROM scored)
WHERE rank <= 3"""
)

RELATED_ARTICLES_SQL = (
    """
WITH items AS (SELECT id, embedding FROM news_vectors WHERE published_at > 1711648800),
scored AS (
  SELECT a.id, b.id AS neighbor_id, """
    + _PAIR_DISTANCES.format(a="a.embedding", b="b.embedding")
    + """ AS distance
  FROM items a JOIN items b ON a.id <> b.id)
SELECT id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance, neighbor_id) AS rank FROM scored)
WHERE rank <= 3"""
)

TITLE_POPULARITY_SQL = """
WITH docs AS (
  SELECT CAST(json_extract(result, '$.documents') AS VARCHAR[][]) AS d
  FROM recommendation_log
  WHERE json_valid(result) AND json_type(result) = 'OBJECT' AND json_type(result, '$.documents') = 'ARRAY'),
titles AS (SELECT unnest(flatten(d)) AS title FROM docs),
counts AS (SELECT title, count(*) AS count FROM titles WHERE title IS NOT NULL GROUP BY title)
SELECT title, count, CAST(row_number() OVER (ORDER BY count DESC, title) AS INTEGER) AS rank FROM counts"""

TITLE_POPULARITY_HITS_SQL = """
WITH elements AS (
  SELECT unnest(json_extract(result, '$[*]')) AS e
  FROM recommendation_log WHERE json_valid(result) AND json_type(result) = 'ARRAY'),
titles AS (SELECT json_extract_string(e, '$.title') AS title FROM elements WHERE json_type(e) = 'OBJECT'),
counts AS (SELECT title, count(*) AS count FROM titles WHERE title IS NOT NULL GROUP BY title)
SELECT title, count, CAST(row_number() OVER (ORDER BY count DESC, title) AS INTEGER) AS rank FROM counts"""

APPROX_TITLE_TOPK_SQL = """
WITH elements AS (
  SELECT unnest(json_extract(result, '$[*]')) AS e
  FROM recommendation_log WHERE json_valid(result) AND json_type(result) = 'ARRAY'),
titles AS (SELECT json_extract_string(e, '$.title') AS title FROM elements WHERE json_type(e) = 'OBJECT')
SELECT title, count(*) AS estimate FROM titles WHERE title IS NOT NULL
GROUP BY title ORDER BY estimate DESC, title LIMIT 100"""

RECOMMENDATION_DRIFT_SQL = """
WITH parsed AS (
  SELECT user_id, created_at, result,
         CASE WHEN json_valid(result) AND json_type(result) = 'ARRAY' THEN
                list_sort(list_distinct(list_filter(list_transform(
                  list_filter(json_extract(result, '$[*]'), lambda e: json_type(e) = 'OBJECT'),
                  lambda e: json_extract_string(e, '$.id')), lambda i: i IS NOT NULL)))
              WHEN json_valid(result) AND json_type(result) = 'OBJECT' AND json_type(result, '$.ids') = 'ARRAY' THEN
                list_sort(list_distinct(list_filter(flatten(CAST(json_extract(result, '$.ids') AS VARCHAR[][])), lambda i: i IS NOT NULL)))
         END AS ids
  FROM recommendation_log WHERE user_id IS NOT NULL),
ordered AS (
  SELECT *, lag(ids) OVER (PARTITION BY user_id ORDER BY created_at, result) AS prev
  FROM parsed WHERE ids IS NOT NULL)
SELECT user_id, count(*) AS runs, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> ids) AS changes,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM ordered GROUP BY user_id"""
