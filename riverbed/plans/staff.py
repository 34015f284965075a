"""Employee document index jobs.

Index requests arrive in ``req_id`` order. A request whose source fields are
all null is empty: it is dead-lettered and changes nothing. For each
(index_name, doc_id) the latest non-empty request holds the whole document and
the version counts the non-empty requests. Ids compare exactly as text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.operators.filters import within
from riverbed.operators.ordered import running_count_by_key
from riverbed.operators.search import bm25_scores, search_index, with_scores, write_index
from riverbed.session import use_utc, work_folder
from riverbed.sources.tables import read_table

SOURCE_FIELDS = ["full_name", "age", "position", "country", "join_date", "salary"]
DOC_KEY = ["index_name", "doc_id"]
DEFAULT_REQUESTS = [("staff", "1"), ("staff", "2"), ("contractors", "1"), ("staff", "00-00000000")]


def is_empty_request():
    """True when every source field of the request is null."""
    return ~reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in SOURCE_FIELDS])


def index_state(requests: DataFrame) -> DataFrame:
    """Current document per (index_name, doc_id) with its version.

    ``max_by`` and ``count`` are partial aggregates, so an id rewritten very
    often is reduced map-side.
    """
    live = requests.where(~is_empty_request())
    return (live.groupBy(*DOC_KEY)
            .agg(F.max_by(F.struct(*SOURCE_FIELDS), "req_id").alias("d"),
                 F.count(F.lit(1)).alias("version"))
            .select(*DOC_KEY, "version", *[F.col(f"d.{c}").alias(c) for c in SOURCE_FIELDS]))


def apply_requests(state: DataFrame, requests: DataFrame) -> DataFrame:
    """Merge a batch of index requests into an existing index state: a pair's
    latest non-empty request replaces its whole document and its version grows
    by the number of non-empty requests; untouched documents stay as they were."""
    fresh = index_state(requests)
    old = state.select(*DOC_KEY, F.col("version").alias("_old_version"),
                       F.struct(*SOURCE_FIELDS).alias("_old"))
    new = fresh.select(*DOC_KEY, F.col("version").alias("_new_version"), F.struct(*SOURCE_FIELDS).alias("_new"))
    merged = old.join(new, DOC_KEY, "full_outer").select(
        *DOC_KEY,
        (F.coalesce("_old_version", F.lit(0)) + F.coalesce("_new_version", F.lit(0))).alias("version"),
        F.coalesce("_new", "_old").alias("d"))
    return merged.select(*DOC_KEY, "version", *[F.col(f"d.{c}").alias(c) for c in SOURCE_FIELDS])


def request_outcomes(requests: DataFrame) -> DataFrame:
    """Outcome of every request: created, updated or dead_letter, with the version after it."""
    rows = requests.select("req_id", *DOC_KEY, is_empty_request().alias("_empty"))
    counted = running_count_by_key(rows, DOC_KEY, "req_id", "version", counted=~F.col("_empty"))
    result = (F.when(F.col("_empty"), "dead_letter").when(F.col("version") == 1, "created").otherwise("updated"))
    return counted.select("req_id", *DOC_KEY, result.alias("result"),
                          F.when(~F.col("_empty"), F.col("version")).alias("version"))


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "staff_docs")


def staff_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome and version of every index request, applied in order."""
    return request_outcomes(_requests(spark, data_dir))


def staff_doc_get(spark: SparkSession, data_dir: str, index: str = "staff", doc_id: str = "1") -> DataFrame:
    """One document by index and id; the filter reaches the scan before aggregating."""
    reqs = _requests(spark, data_dir).where((F.col("index_name") == index) & (F.col("doc_id") == doc_id))
    return index_state(reqs)


def staff_doc_multi_get(spark: SparkSession, data_dir: str, requests=None) -> DataFrame:
    """One answer per requested (index, id), in request order, misses included.

    Requests are a parameter list, so their frame is broadcast; the semi join
    keeps only requested ids before the index state is built.
    """
    pairs = list(DEFAULT_REQUESTS if requests is None else requests)
    asked = spark.createDataFrame([(i, idx, doc) for i, (idx, doc) in enumerate(pairs)],
                                  "position int, index_name string, doc_id string")
    reqs = _requests(spark, data_dir).join(F.broadcast(asked.select(*DOC_KEY).distinct()), DOC_KEY, "left_semi")
    state = index_state(reqs).withColumnRenamed("position", "src_position")
    return (asked.join(state, DOC_KEY, "left")
            .select("position", *DOC_KEY, F.col("version").isNotNull().alias("found"), "version",
                    "full_name", "age", "src_position", "country", "join_date", "salary")
            .orderBy("position"))


def staff_documents(spark: SparkSession, data_dir: str, index: str = "staff") -> DataFrame:
    return index_state(_requests(spark, data_dir).where(F.col("index_name") == index))


def staff_search_scores(spark: SparkSession, data_dir: str, q: str = "software") -> DataFrame:
    """BM25 score of every 'staff' document matching the query on its position."""
    docs = staff_documents(spark, data_dir)
    return bm25_scores(docs, "doc_id", "position", q)


def staff_search_many(spark: SparkSession, data_dir: str, searches: list[str] | None = None, size: int = 10) -> DataFrame:
    """First page of many searches, answered from one postings table; by default the ten most common positions."""
    path = work_folder(spark)
    write_index(staff_documents(spark, data_dir), "doc_id", "position", path)
    if searches is None:
        searches = [row["position"] for row in staff_position_terms(spark, data_dir).collect()]
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc(F.round("score", 6)), "doc_id"))
    return (search_index(spark, path, searches).withColumn("rank", rank).where(F.col("rank") <= size)
            .select("query", "rank", "doc_id", "score"))


def search_page(scored: DataFrame, age_from: int, age_to: int, start: int, size: int) -> DataFrame:
    """Hits in the age range ranked by rounded score then id; ranks start+1..start+size.

    The range filter runs after scoring, so it does not change scores. The
    sort is a top-k of start+size rows; ranks are numbered on that bounded set.
    """
    hits = (scored.where(within(F.col("age"), age_from, age_to))
            .withColumn("_rounded", F.round("score", 6)))
    top = hits.orderBy(F.desc("_rounded"), "doc_id").limit(start + size)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("_rounded"), "doc_id")).cast("int"))
    return (ranked.where(F.col("rank") > start)
            .select("rank", "doc_id", "score", "age", "position"))


def staff_search_filtered(spark: SparkSession, data_dir: str, q: str = "software",
                          age_from: int = 20, age_to: int = 40, start: int = 0, size: int = 10) -> DataFrame:
    """Search, keep hits aged 20 to 40 without rescoring, return the first page."""
    scored = with_scores(staff_documents(spark, data_dir), "position", q)
    return search_page(scored, age_from, age_to, start, size)


def bucket_report(docs: DataFrame, top: int = 10) -> DataFrame:
    """Head count and mean salary per country (top countries by count) and per join year.

    Years run from each country's first to last join year, empty years as 0. Documents are aggregated
    once, per country and year; a country's own figures are the sums of its years'.
    """
    years = (docs.where(F.col("country").isNotNull()).groupBy("country", F.year("join_date").alias("year"))
             .agg(F.count(F.lit(1)).alias("docs"), F.sum("salary").alias("salaries"), F.count("salary").alias("paid")))
    countries = (years.groupBy("country")
                 .agg(F.sum("docs").alias("docs"), F.sum("salaries").alias("salaries"), F.sum("paid").alias("paid"),
                      F.min("year").alias("first"), F.max("year").alias("last"),
                      F.collect_list(F.when(F.col("year").isNotNull(), F.struct("year", "docs", "salaries", "paid"))).alias("years"))
                 .orderBy(F.desc("docs"), "country").limit(top))
    whole = F.struct(F.lit(None).cast("int").alias("year"), "docs", "salaries", "paid")
    known = F.transform("years", lambda y: y["year"])

    def year_row(year):
        place = F.array_position(known, year)
        found = F.when(place > 0, F.element_at("years", F.nullif(place, F.lit(0)).cast("int")))
        return F.struct(year.alias("year"), F.coalesce(found["docs"], F.lit(0)).alias("docs"),
                        found["salaries"].alias("salaries"), F.coalesce(found["paid"], F.lit(0)).alias("paid"))

    span = F.when(F.col("first").isNotNull(), F.transform(F.sequence("first", "last"), year_row))
    rows = countries.select("country", F.inline(F.concat(F.array(whole), F.coalesce(span, F.array().cast(
        "array<struct<year:int,docs:bigint,salaries:bigint,paid:bigint>>")))))
    return rows.select("country", "year", "docs", (F.col("salaries") / F.nullif("paid", F.lit(0))).alias("avg_salary"))


def staff_bucket_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count per country and per joining year, with mean salary at both levels."""
    return bucket_report(staff_documents(spark, data_dir))


def staff_position_terms(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ten most common position values of 'staff' documents."""
    docs = staff_documents(spark, data_dir)
    return (docs.where(F.col("position").isNotNull())
            .groupBy("position").agg(F.count(F.lit(1)).alias("docs"))
            .orderBy(F.desc("docs"), "position").limit(top))


def staff_match_all(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """The first ten documents of all indexes by index name, then id."""
    state = index_state(_requests(spark, data_dir))
    return state.orderBy("index_name", "doc_id").limit(size)


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)

_LIVE_SQL = "NOT (full_name IS NULL AND age IS NULL AND position IS NULL AND country IS NULL " \
            "AND join_date IS NULL AND salary IS NULL)"

_STATE_SQL = f"""
WITH state AS (
  SELECT index_name, doc_id, version, full_name, age, position, country, join_date, salary FROM (
    SELECT *, row_number() OVER (PARTITION BY index_name, doc_id ORDER BY req_id DESC) AS rn,
           count(*) OVER (PARTITION BY index_name, doc_id) AS version
    FROM staff_docs WHERE {_LIVE_SQL}
  ) WHERE rn = 1
)"""

INDEX_UPSERT_SQL = f"""
SELECT req_id, index_name, doc_id,
       CASE WHEN version = 1 THEN 'created' ELSE 'updated' END AS result, version
FROM (SELECT req_id, index_name, doc_id,
             count(*) OVER (PARTITION BY index_name, doc_id ORDER BY req_id ROWS UNBOUNDED PRECEDING) AS version
      FROM staff_docs WHERE {_LIVE_SQL})
UNION ALL
SELECT req_id, index_name, doc_id, 'dead_letter', NULL FROM staff_docs WHERE NOT ({_LIVE_SQL})
"""

DOC_GET_SQL = _STATE_SQL + " SELECT * FROM state WHERE index_name = 'staff' AND doc_id = '1'"

DOC_MULTI_GET_SQL = _STATE_SQL + """
SELECT r.position, r.index_name, r.doc_id, s.version IS NOT NULL AS found, s.version, s.full_name, s.age,
       s.position AS src_position, s.country, s.join_date, s.salary
FROM (VALUES (0, 'staff', '1'), (1, 'staff', '2'), (2, 'contractors', '1'), (3, 'staff', '00-00000000'))
     AS r(position, index_name, doc_id)
LEFT JOIN state s ON s.index_name = r.index_name AND s.doc_id = r.doc_id
"""

_SCORES_SQL = _STATE_SQL + r""",
docs AS (SELECT * FROM state WHERE index_name = 'staff'),
toks AS (SELECT doc_id, COALESCE(regexp_extract_all(lower(position), '[\p{L}\p{N}]+'), []) AS t FROM docs),
stats AS (SELECT count(*) AS n, avg(len(t)) AS avg_len FROM toks),
occ AS (SELECT doc_id, len(t) AS len, unnest(t) AS term FROM toks),
tf AS (SELECT doc_id, len, term, count(*) AS tf FROM occ WHERE term IN ('software') GROUP BY ALL),
dfreq AS (SELECT term, count(*) AS n_t FROM tf GROUP BY term),
scores AS (
  SELECT doc_id, sum(ln(1 + (n - n_t + 0.5) / (n_t + 0.5))
                     * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len / avg_len))) AS score
  FROM tf JOIN dfreq USING (term) CROSS JOIN stats GROUP BY doc_id
)"""

SEARCH_SCORES_SQL = _SCORES_SQL + " SELECT doc_id, score FROM scores"

SEARCH_MANY_SQL = _STATE_SQL + r""",
docs AS (SELECT * FROM state WHERE index_name = 'staff'),
queries AS (SELECT position AS query FROM docs WHERE position IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10),
toks AS (SELECT doc_id, COALESCE(regexp_extract_all(lower(position), '[\p{L}\p{N}]+'), []) AS t FROM docs),
stats AS (SELECT count(*) AS n, avg(len(t)) AS avg_len FROM toks),
occ AS (SELECT doc_id, len(t) AS len, unnest(t) AS term FROM toks),
tf AS (SELECT doc_id, len, term, count(*) AS tf FROM occ GROUP BY ALL),
dfreq AS (SELECT term, count(*) AS n_t FROM tf GROUP BY term),
wanted AS (SELECT DISTINCT query, unnest(regexp_extract_all(lower(query), '[\p{L}\p{N}]+')) AS term FROM queries),
scores AS (
  SELECT query, doc_id, sum(ln(1 + (n - n_t + 0.5) / (n_t + 0.5))
                            * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len / avg_len))) AS score
  FROM wanted JOIN tf USING (term) JOIN dfreq USING (term) CROSS JOIN stats GROUP BY query, doc_id)
SELECT query, CAST(rank AS INTEGER) AS rank, doc_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY round(score, 6) DESC, doc_id) AS rank FROM scores)
WHERE rank <= 10"""

SEARCH_FILTERED_SQL = _SCORES_SQL + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY round(s.score, 6) DESC, s.doc_id) AS INTEGER) AS rank,
         s.doc_id, s.score, d.age, d.position
  FROM scores s JOIN docs d USING (doc_id) WHERE d.age BETWEEN 20 AND 40
) WHERE rank BETWEEN 1 AND 10"""

BUCKET_REPORT_SQL = _STATE_SQL + """,
docs AS (SELECT *, year(join_date) AS year FROM state WHERE index_name = 'staff' AND country IS NOT NULL),
top AS (SELECT country, count(*) AS docs, avg(salary) AS avg_salary, min(year) AS first, max(year) AS last
        FROM docs GROUP BY country ORDER BY docs DESC, country LIMIT 10),
years AS (SELECT country, year, count(*) AS docs, avg(salary) AS avg_salary
          FROM docs WHERE year IS NOT NULL GROUP BY country, year),
span AS (SELECT country, unnest(generate_series(first, last)) AS year FROM top WHERE first IS NOT NULL)
SELECT country, CAST(NULL AS INTEGER) AS year, docs, avg_salary FROM top
UNION ALL
SELECT s.country, CAST(s.year AS INTEGER), COALESCE(y.docs, 0), y.avg_salary
FROM span s LEFT JOIN years y ON s.country = y.country AND s.year = y.year
"""

POSITION_TERMS_SQL = _STATE_SQL + """
SELECT position, count(*) AS docs FROM state WHERE index_name = 'staff' AND position IS NOT NULL
GROUP BY position ORDER BY docs DESC, position LIMIT 10"""

MATCH_ALL_SQL = _STATE_SQL + " SELECT * FROM state ORDER BY index_name, doc_id LIMIT 10"
