"""Rating data preparation and fold-level baselines.

``movie_ratings`` is an export in file order (``seq``); exact copies share a
``seq``.  Ordered splits number rows by (seq, user_id, movie_id) with the
distributed numbering of ``operators.ordering``; random splits hash ``seq``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.hashing import unit_hash_sql
from lodestar.operators.ordering import add_row_id, prefix_max
from lodestar.operators.sampling import fold_sides, holdout_sides, kfold_split, latest_holdout, mark_user_holdouts, random_split
from lodestar.session import read_table, work_path
from lodestar.sources.csv import read_tsv_sets, write_tsv_sets
from lodestar.sources.text import IngestResult, ingest_lines

RATING_COLUMNS = ["user_id", "movie_id", "rating", "unix_ts", "seq"]
RATING_SCHEMA = "user_id bigint, movie_id bigint, rating int, unix_ts bigint, seq bigint"
FILE_ORDER = ["seq", "user_id", "movie_id"]
FOLDS = 5
RECOMMEND_SPLIT_SEED = 1
TRAIN_SHARE = 0.8
# Per-user holdouts: name, first and last position tested, and the cap on test rows.
USER_HOLDOUTS = (("ua", 1, 10), ("ub", 11, 20))
HOLDOUT_CAP = 100_000
# Holdout by time: how many of each user's latest ratings are tested.
LATEST_TESTED = 10

_POS_SQL = ("SELECT *, row_number() OVER (ORDER BY seq, user_id, movie_id) - 1 AS pos, "
            "count(*) OVER () AS n FROM movie_ratings")
_FOLDS_SQL = f"SELECT *, CAST(floor(pos * {FOLDS} / n) + 1 AS INTEGER) AS fold FROM ({_POS_SQL})"
_RATED_SQL = "SELECT DISTINCT ON (seq) * FROM movie_ratings WHERE rating IS NOT NULL"

RATING_FILE_ORDER_IDS_SQL = f"SELECT pos, seq, user_id, movie_id FROM ({_POS_SQL})"

MAKE_RATING_FOLDS_SQL = (
    f"SELECT f.f AS fold, CASE WHEN r.fold = f.f THEN 'test' ELSE 'base' END AS side, "
    f"user_id, movie_id, rating, unix_ts, seq FROM ({_FOLDS_SQL}) r, range(1, {FOLDS + 1}) f(f)")

MAKE_USER_HOLDOUTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS holdout, CASE WHEN k BETWEEN {lo} AND {hi} AND "
    f"sum(CASE WHEN k BETWEEN {lo} AND {hi} THEN 1 ELSE 0 END) OVER (ORDER BY seq, user_id, movie_id, k "
    f"ROWS UNBOUNDED PRECEDING) <= {HOLDOUT_CAP} THEN 'test' ELSE 'base' END AS side, "
    f"user_id, movie_id, rating, unix_ts, seq FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY user_id ORDER BY seq, user_id, movie_id) AS k FROM movie_ratings)"
    for name, lo, hi in USER_HOLDOUTS)

RANDOM_SPLIT_RATINGS_SQL = (
    f"SELECT seq, CASE WHEN {unit_hash_sql(RECOMMEND_SPLIT_SEED, 'seq')} < {TRAIN_SHARE} "
    f"THEN 'train' ELSE 'test' END AS side FROM ({_RATED_SQL})")

LATEST_RATING_PER_PAIR_SQL = (
    "SELECT user_id, movie_id, arg_max(rating, (unix_ts IS NOT NULL, coalesce(unix_ts, 0), seq)) AS rating, "
    "arg_max(unix_ts, (unix_ts IS NOT NULL, coalesce(unix_ts, 0), seq)) AS unix_ts, "
    "max_by(seq, (unix_ts IS NOT NULL, coalesce(unix_ts, 0), seq)) AS seq, count(DISTINCT seq) AS n_ratings "
    "FROM movie_ratings WHERE rating IS NOT NULL GROUP BY user_id, movie_id")

RATINGS_DATASET_INFO_SQL = (
    "SELECT count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies, "
    "count(DISTINCT CASE WHEN rating IS NOT NULL THEN seq END) AS ratings, count(*) AS stored_rows "
    "FROM movie_ratings")

MEAN_PREDICTOR_FOLD_RMSE_SQL = (
    f"WITH r AS (SELECT * FROM ({_FOLDS_SQL}) WHERE rating IS NOT NULL), f AS (SELECT range AS fold FROM "
    f"range(1, {FOLDS + 1})), b AS (SELECT f.fold, count(r.rating) AS base_rows, avg(r.rating) AS base_mean "
    f"FROM f LEFT JOIN r ON r.fold <> f.fold GROUP BY f.fold) "
    f"SELECT CAST(b.fold AS INTEGER) AS fold, b.base_rows, count(t.rating) AS test_rows, b.base_mean, "
    f"sqrt(avg((t.rating - b.base_mean) ^ 2)) AS rmse FROM b LEFT JOIN r t ON t.fold = b.fold "
    f"GROUP BY b.fold, b.base_rows, b.base_mean")

COLD_START_FOLD_COUNTS_SQL = (
    f"WITH r AS (SELECT * FROM ({_FOLDS_SQL}) WHERE rating IS NOT NULL), "
    f"u AS (SELECT user_id, min(fold) = max(fold) AS only FROM r GROUP BY user_id), "
    f"m AS (SELECT movie_id, min(fold) = max(fold) AS only FROM r GROUP BY movie_id), "
    f"f AS (SELECT CAST(range AS INTEGER) AS fold FROM range(1, {FOLDS + 1})) "
    f"SELECT f.fold, count(r.seq) AS test_rows, count(r.seq) FILTER (WHERE u.only) AS new_user_rows, "
    f"count(r.seq) FILTER (WHERE m.only) AS new_movie_rows, "
    f"count(r.seq) FILTER (WHERE u.only OR m.only) AS new_either_rows FROM f LEFT JOIN r ON r.fold = f.fold "
    f"LEFT JOIN u ON u.user_id = r.user_id LEFT JOIN m ON m.movie_id = r.movie_id GROUP BY f.fold")

RULE_PREDICTION_RMSE_SQL = (
    f"WITH r AS (SELECT * FROM ({_FOLDS_SQL}) WHERE rating IS NOT NULL), "
    f"um AS (SELECT user_id, avg(rating) AS p FROM r WHERE fold <> 1 GROUP BY user_id), "
    f"t AS (SELECT r.rating, um.p FROM r LEFT JOIN um USING (user_id) WHERE r.fold = 1) "
    f"SELECT count(p) AS scored_rows, count(*) - count(p) AS dropped_rows, "
    f"sqrt(avg((rating - p) ^ 2)) AS rmse FROM t")

INGEST_RATING_LINES_SQL = (
    "WITH p AS (SELECT line_no, string_split(line, chr(9)) AS f FROM rating_lines), "
    "v AS (SELECT line_no, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS u, "
    "CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS m, "
    "CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS r, "
    "CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS ts, len(f) AS k FROM p) "
    "SELECT line_no, u AS user_id, m AS movie_id, r AS rating, ts AS unix_ts FROM v "
    "WHERE k >= 4 AND u IS NOT NULL AND m IS NOT NULL AND r IS NOT NULL AND ts IS NOT NULL")


MOVIE_RATING_STATS_SQL = (
    f"WITH r AS ({_RATED_SQL}), s AS (SELECT movie_id, count(*) AS ratings, count(DISTINCT user_id) AS raters, "
    "avg(rating) AS mean_rating, min(unix_ts) AS first_ts, max(unix_ts) AS last_ts FROM r GROUP BY movie_id) "
    "SELECT s.movie_id, m.title, s.ratings, s.raters, s.mean_rating, s.first_ts, s.last_ts "
    "FROM s LEFT JOIN movies m USING (movie_id)")

USER_ACTIVITY_SUMMARY_SQL = (
    f"WITH r AS ({_RATED_SQL}), p AS (SELECT user_id, movie_id, count(*) AS k FROM r GROUP BY 1, 2) "
    "SELECT r.user_id, count(*) AS ratings, count(DISTINCT r.movie_id) AS movies, "
    "(SELECT count(*) FROM p WHERE p.user_id = r.user_id AND p.k > 1) AS rerated_movies, avg(rating) AS mean_rating, "
    "min(unix_ts) AS first_ts, max(unix_ts) AS last_ts FROM r GROUP BY r.user_id")


USER_MEAN_FOLD_RMSE_SQL = (
    f"WITH r AS (SELECT * FROM ({_FOLDS_SQL}) WHERE rating IS NOT NULL), "
    f"f AS (SELECT CAST(range AS INTEGER) AS fold FROM range(1, {FOLDS + 1})), "
    "um AS (SELECT f.fold, r.user_id, avg(r.rating) AS p FROM f JOIN r ON r.fold <> f.fold GROUP BY 1, 2), "
    "t AS (SELECT f.fold, r.rating, um.p FROM f LEFT JOIN r ON r.fold = f.fold "
    "LEFT JOIN um ON um.fold = f.fold AND um.user_id = r.user_id) "
    "SELECT fold, count(p) AS scored_rows, count(rating) - count(p) AS dropped_rows, "
    "sqrt(avg((rating - p) ^ 2)) AS rmse FROM t GROUP BY fold")

GENRE_RATING_STATS_SQL = (
    f"WITH r AS ({_RATED_SQL}), m AS (SELECT movie_id, count(*) AS n, sum(rating) AS s FROM r GROUP BY 1), "
    "g AS (SELECT m.movie_id, m.n, m.s, unnest(c.genres) AS genre FROM m JOIN movies c USING (movie_id)) "
    "SELECT genre, count(DISTINCT movie_id) AS movies, CAST(sum(n) AS BIGINT) AS ratings, "
    "sum(s) / sum(n) AS mean_rating FROM g GROUP BY genre")


LATE_RATING_ROWS_SQL = (
    "WITH d AS (SELECT DISTINCT ON (seq) seq, user_id, movie_id, unix_ts FROM movie_ratings), "
    "p AS (SELECT *, max(unix_ts) OVER (ORDER BY seq, user_id, movie_id ROWS BETWEEN UNBOUNDED PRECEDING "
    "AND 1 PRECEDING) AS latest_before FROM d) "
    "SELECT seq, user_id, movie_id, unix_ts, latest_before, latest_before - unix_ts AS lag_seconds "
    "FROM p WHERE unix_ts < latest_before")

RATING_TIME_HOLDOUT_SQL = (
    "SELECT seq, user_id, movie_id, rating, unix_ts, CASE WHEN row_number() OVER (PARTITION BY user_id "
    f"ORDER BY unix_ts DESC NULLS LAST, seq DESC) <= {LATEST_TESTED} THEN 'test' ELSE 'train' END AS side FROM ({_RATED_SQL})")

MERGE_RATING_LINES_SQL = (
    f"WITH c AS (SELECT user_id, movie_id, rating, unix_ts, 0 AS new, 0 AS line_no FROM ({LATEST_RATING_PER_PAIR_SQL}) "
    f"UNION ALL SELECT user_id, movie_id, rating, unix_ts, 1, line_no FROM ({INGEST_RATING_LINES_SQL})), "
    "w AS (SELECT *, min(new) OVER (PARTITION BY user_id, movie_id) AS only_new, row_number() OVER (PARTITION BY user_id, movie_id "
    "ORDER BY unix_ts DESC NULLS LAST, new DESC, line_no DESC) AS k FROM c) "
    "SELECT user_id, movie_id, rating, unix_ts, CASE WHEN only_new = 1 THEN 'added' WHEN new = 1 THEN 'updated' ELSE 'kept' END AS change "
    "FROM w WHERE k = 1")


def ratings_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_ratings").select(*RATING_COLUMNS)


def rated_rows(raw: DataFrame) -> DataFrame:
    """Rows with a rating, exact copies (same seq) once; re-ratings stay separate."""
    return raw.filter(F.col("rating").isNotNull()).dropDuplicates(["seq"])


def split_rated(spark: SparkSession, tables_dir: str, seed: int = RECOMMEND_SPLIT_SEED) -> DataFrame:
    """Rated rows with a reproducible 80/20 'train'/'test' side drawn from seq."""
    return random_split(rated_rows(ratings_raw(spark, tables_dir)), "seq", (TRAIN_SHARE, 1 - TRAIN_SHARE),
                        seed=seed, name="side")


def random_split_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """seq and side of every rated row under the recommender's 80/20 split."""
    return split_rated(spark, tables_dir).select("seq", "side")


def rating_file_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free position 0..n-1 of every rating row in export order."""
    keys = ratings_raw(spark, tables_dir).select(*FILE_ORDER)
    return add_row_id(keys, FILE_ORDER, "pos").select("pos", "seq", "user_id", "movie_id")


def rating_folds(spark: SparkSession, tables_dir: str, k: int = FOLDS) -> DataFrame:
    """Every rating row with its contiguous file-order block 1..k."""
    return kfold_split(ratings_raw(spark, tables_dir), FILE_ORDER, k, name="fold")


def fold_sets(spark: SparkSession, tables_dir: str, k: int = FOLDS) -> DataFrame:
    """Every row once per fold: 'test' in its own block, 'base' in the others."""
    return fold_sides(rating_folds(spark, tables_dir, k), k).select("fold", "side", *RATING_COLUMNS)


def make_rating_folds(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the ten base/test sets of five file-order folds; return their rows as written."""
    target = path or work_path(spark, "rating-folds")
    write_tsv_sets(rating_folds(spark, tables_dir), target, ["fold", "side"], ["user_id", "movie_id"], RATING_COLUMNS,
                   place=lambda rows: fold_sides(rows, FOLDS))
    back = read_tsv_sets(spark, target, RATING_SCHEMA)
    return back.select(F.col("fold").cast("int").alias("fold"), "side", *RATING_COLUMNS)


def marked_holdouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row once, with the per-user holdouts that test it as the bits of ``tested``."""
    ranges = {name: (lo, hi) for name, lo, hi in USER_HOLDOUTS}
    return mark_user_holdouts(ratings_raw(spark, tables_dir), "user_id", FILE_ORDER, ranges, HOLDOUT_CAP)


def place_in_holdouts(marked: DataFrame) -> DataFrame:
    return holdout_sides(marked, [name for name, _, _ in USER_HOLDOUTS]).select("holdout", "side", *RATING_COLUMNS)


def user_holdout_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row once per per-user holdout ('ua', 'ub') with its side."""
    return place_in_holdouts(marked_holdouts(spark, tables_dir))


def make_user_holdouts(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the base and test sets of both per-user holdouts; return their rows as written."""
    target = path or work_path(spark, "user-holdouts")
    write_tsv_sets(marked_holdouts(spark, tables_dir), target, ["holdout", "side"], ["user_id", "movie_id"],
                   RATING_COLUMNS, place=place_in_holdouts)
    return read_tsv_sets(spark, target, RATING_SCHEMA).select("holdout", "side", *RATING_COLUMNS)


def rating_time_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated rows, each user's ten latest by rating time on side 'test' and all earlier ones on 'train'."""
    rated = rated_rows(ratings_raw(spark, tables_dir))
    return latest_holdout(rated, "user_id", "unix_ts", "seq", LATEST_TESTED).select("seq", "user_id", "movie_id", "rating", "unix_ts", "side")


def latest_rating_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (user, movie): the latest rating (NULL time oldest, ties by seq) and its count."""
    rated = ratings_raw(spark, tables_dir).filter(F.col("rating").isNotNull())
    newest = F.max(F.struct(F.col("unix_ts").isNotNull().alias("has_ts"),
                            F.coalesce(F.col("unix_ts"), F.lit(0)).alias("ts"),
                            F.col("seq").alias("seq"), F.col("rating").alias("rating"),
                            F.col("unix_ts").alias("unix_ts")))
    return (rated.groupBy("user_id", "movie_id")
            .agg(newest.alias("m"), F.count_distinct("seq").alias("n_ratings"))
            .select("user_id", "movie_id", "m.rating", "m.unix_ts", "m.seq", "n_ratings"))


def ratings_dataset_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users and movies, distinct rated rows, and stored rows."""
    raw = ratings_raw(spark, tables_dir)
    return raw.agg(F.count_distinct("user_id").alias("users"), F.count_distinct("movie_id").alias("movies"),
                   F.count_distinct(F.when(F.col("rating").isNotNull(), F.col("seq"))).alias("ratings"),
                   F.count(F.lit(1)).alias("stored_rows"))


def _fold_numbers(spark: SparkSession, k: int = FOLDS) -> DataFrame:
    return spark.range(1, k + 1).select(F.col("id").cast("int").alias("fold"))


def mean_predictor_fold_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fold: base and test sizes, base mean, and RMSE of predicting that mean.

    One aggregation yields count, sum and sum of squares per fold; the base of
    a fold is the total minus the fold, so no row is read twice.
    """
    rated = rating_folds(spark, tables_dir).filter(F.col("rating").isNotNull())
    r = F.col("rating").cast("double")
    per = rated.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.sum(r).alias("s"), F.sum(r * r).alias("q"))
    per = _fold_numbers(spark).join(per, "fold", "left").fillna(0, ["n", "s", "q"])
    everything = Window.partitionBy()
    x = per.select("fold", "n", "s", "q", F.sum("n").over(everything).alias("tn"),
                   F.sum("s").over(everything).alias("ts"))
    base_n = F.col("tn") - F.col("n")
    mean = F.try_divide(F.col("ts") - F.col("s"), base_n.cast("double"))
    x = x.withColumn("base_mean", mean)
    sq = F.col("q") - 2 * F.col("base_mean") * F.col("s") + F.col("n") * F.col("base_mean") * F.col("base_mean")
    rmse = F.sqrt(F.greatest(F.lit(0.0), F.try_divide(sq, F.col("n").cast("double"))))
    return x.select("fold", base_n.cast("bigint").alias("base_rows"), F.col("n").cast("bigint").alias("test_rows"),
                    "base_mean", rmse.alias("rmse"))


def cold_start_fold_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fold: test rows whose user, movie, or either never occurs in that fold's base.

    A user is new to fold f exactly when all of their rated rows lie in f, so
    one aggregation per id (min and max fold) replaces five anti joins.
    """
    rated = rating_folds(spark, tables_dir).filter(F.col("rating").isNotNull()).select("fold", "user_id", "movie_id")
    users = rated.groupBy("user_id").agg((F.min("fold") == F.max("fold")).alias("new_user"))
    movies = rated.groupBy("movie_id").agg((F.min("fold") == F.max("fold")).alias("new_movie"))
    x = rated.join(users, "user_id").join(movies, "movie_id")
    per = x.groupBy("fold").agg(
        F.count(F.lit(1)).alias("test_rows"), F.sum(F.col("new_user").cast("long")).alias("new_user_rows"),
        F.sum(F.col("new_movie").cast("long")).alias("new_movie_rows"),
        F.sum((F.col("new_user") | F.col("new_movie")).cast("long")).alias("new_either_rows"))
    cols = ["test_rows", "new_user_rows", "new_movie_rows", "new_either_rows"]
    return _fold_numbers(spark).join(per, "fold", "left").fillna(0, cols).select(
        "fold", *[F.col(c).cast("bigint").alias(c) for c in cols])


def user_mean_predictions(base: DataFrame, test: DataFrame, user: str = "user_id",
                          rating: str = "rating", name: str = "prediction") -> DataFrame:
    """Test rows with the mean base rating of their user (NULL for a user with no base row)."""
    means = base.groupBy(user).agg(F.avg(F.col(rating).cast("double")).alias(name))
    return test.join(means, user, "left")


def rule_prediction_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of predicting each user's mean base rating on fold 1's test block."""
    rated = rating_folds(spark, tables_dir).filter(F.col("rating").isNotNull())
    base, test = rated.filter(F.col("fold") != 1), rated.filter(F.col("fold") == 1)
    scored = user_mean_predictions(base, test)
    err = F.col("rating") - F.col("prediction")
    return scored.agg(F.count("prediction").alias("scored_rows"),
                      (F.count(F.lit(1)) - F.count("prediction")).alias("dropped_rows"),
                      F.sqrt(F.avg(err * err)).alias("rmse"))


@dataclass
class IngestOutput:
    result: IngestResult
    rows_path: str
    quarantine_path: str


def ingest_rating_lines_to(spark: SparkSession, tables_dir: str, path: str | None = None,
                           on_error: str = "drop") -> IngestOutput:
    """Parse rating lines; write ``ratings``, ``quarantine`` and ``line_counts`` tables under ``path``."""
    lines = read_table(spark, tables_dir, "rating_lines")
    result = ingest_lines(lines, on_error=on_error)
    base = path or work_path(spark, "rating-lines")
    rows_path, quarantine_path = f"{base}/ratings", f"{base}/quarantine"
    result.rows.write.mode("error").parquet(rows_path)
    result.invalid.write.mode("error").parquet(quarantine_path)
    result.counts.write.mode("error").parquet(f"{base}/line_counts")
    return IngestOutput(result=result, rows_path=rows_path, quarantine_path=quarantine_path)


def ingest_rating_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of the valid rating lines, as written to the typed table."""
    out = ingest_rating_lines_to(spark, tables_dir, out_dir)
    return spark.read.parquet(out.rows_path)


def merge_ratings(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Bring stored ratings up to date with new ones: (user_id, movie_id, rating, unix_ts, change).

    ``stored`` has one row for each user and movie, ``lines`` any number, told apart by line_no.
    The latest time wins, NULL being the oldest; at equal times a new line beats the stored
    rating and a later line an earlier one.  ``change`` is 'added', 'updated' or 'kept'.  Merging
    the same lines into the result again leaves every rating and time as it is.
    """
    pair = [F.col(c).cast("bigint").alias(c) for c in ("user_id", "movie_id")]
    values = [F.col("rating").cast("int").alias("rating"), F.col("unix_ts").cast("bigint").alias("unix_ts")]
    old = stored.select(*pair, *values, F.lit(False).alias("is_new"), F.lit(0).cast("bigint").alias("line_no"))
    new = lines.select(*pair, *values, F.lit(True).alias("is_new"), F.col("line_no").cast("bigint").alias("line_no"))
    # In a struct a NULL time is the smallest.
    latest = F.max(F.struct("unix_ts", "is_new", "line_no", "rating"))
    merged = old.unionByName(new).groupBy("user_id", "movie_id").agg(latest.alias("won"), F.min("is_new").alias("unknown"))
    change = F.when(F.col("unknown"), "added").when(F.col("won.is_new"), "updated").otherwise("kept")
    return merged.select("user_id", "movie_id", "won.rating", "won.unix_ts", change.alias("change"))


def merge_rating_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest stored ratings brought up to date with the valid rating lines, as written.

    Writes tables ``merged``, ``ratings`` (the typed lines), ``quarantine`` (invalid lines with
    their number) and ``line_counts`` under ``out_dir``.
    """
    base = out_dir or work_path(spark, "merged-ratings")
    lines = spark.read.parquet(ingest_rating_lines_to(spark, tables_dir, base).rows_path)
    merge_ratings(latest_rating_per_pair(spark, tables_dir), lines).write.mode("error").parquet(f"{base}/merged")
    return spark.read.parquet(f"{base}/merged")


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rated movie: rated rows, distinct raters, mean rating, first and last time, and its title.

    Exact copies count once; re-ratings count as separate rows.  The per-movie
    aggregate is combined map-side, so a very popular movie is pre-summed in
    every task before the shuffle; the catalog join is a plain left join.
    """
    rated = rated_rows(ratings_raw(spark, tables_dir))
    stats = rated.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.count_distinct("user_id").alias("raters"),
        F.avg("rating").alias("mean_rating"), F.min("unix_ts").alias("first_ts"), F.max("unix_ts").alias("last_ts"))
    movies = read_table(spark, tables_dir, "movies").select("movie_id", "title")
    return stats.join(movies, "movie_id", "left").select(
        "movie_id", "title", "ratings", "raters", "mean_rating", "first_ts", "last_ts")


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rating user: rated rows, distinct movies, movies rated more than once, mean rating, time span."""
    rated = rated_rows(ratings_raw(spark, tables_dir))
    pairs = rated.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("k"), F.sum("rating").alias("rating_sum"),
        F.min("unix_ts").alias("first_ts"), F.max("unix_ts").alias("last_ts"))
    return pairs.groupBy("user_id").agg(
        F.sum("k").alias("ratings"), F.count(F.lit(1)).alias("movies"),
        F.count(F.when(F.col("k") > 1, 1)).alias("rerated_movies"),
        (F.sum("rating_sum") / F.sum("k")).alias("mean_rating"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def user_mean_fold_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file-order fold: RMSE of predicting each user's mean base rating on the test block.

    A user's base mean for fold f is (user total - user total in f) / (user
    count - user count in f), so one aggregation per (user, fold) serves all
    five folds without re-reading the base five times.
    """
    rated = rating_folds(spark, tables_dir).filter(F.col("rating").isNotNull())
    r = F.col("rating").cast("double")
    per = rated.groupBy("user_id", "fold").agg(F.count(F.lit(1)).alias("n"), F.sum(r).alias("s"))
    user = Window.partitionBy("user_id")
    per = per.withColumn("tn", F.sum("n").over(user)).withColumn("ts", F.sum("s").over(user))
    base_n = F.col("tn") - F.col("n")
    mean = F.try_divide(F.col("ts") - F.col("s"), base_n.cast("double"))
    test = rated.select("user_id", "fold", r.alias("rating"))
    scored = test.join(per.select("user_id", "fold", mean.alias("prediction")), ["user_id", "fold"])
    err = F.col("rating") - F.col("prediction")
    out = scored.groupBy("fold").agg(
        F.count("prediction").alias("scored_rows"),
        (F.count(F.lit(1)) - F.count("prediction")).alias("dropped_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"))
    return _fold_numbers(spark).join(out, "fold", "left").fillna(0, ["scored_rows", "dropped_rows"]).select(
        "fold", F.col("scored_rows").cast("bigint"), F.col("dropped_rows").cast("bigint"), "rmse")


def genre_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog genre: rated movies, rated rows and mean rating (exact copies once).

    Ratings are summed per movie first (map-side combined), so a very popular
    movie is one row before the catalog's genre lists are exploded.
    """
    rated = rated_rows(ratings_raw(spark, tables_dir))
    per_movie = rated.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"),
                                              F.sum(F.col("rating").cast("double")).alias("s"))
    catalog = read_table(spark, tables_dir, "movies").select("movie_id", F.explode("genres").alias("genre"))
    g = per_movie.join(catalog, "movie_id")
    return g.groupBy("genre").agg(F.count_distinct("movie_id").alias("movies"),
                                  F.sum("n").cast("bigint").alias("ratings"),
                                  (F.sum("s") / F.sum("n")).alias("mean_rating"))


def late_rating_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows whose time is older than some row before them in file order.

    Exact copies count once.  For each row, ``latest_before`` is the newest
    time among all earlier rows (a distributed prefix maximum over the export
    order); the row is late when its own time is older, by ``lag_seconds``.
    Rows without a time are not judged.
    """
    rows = ratings_raw(spark, tables_dir).select(*FILE_ORDER, "unix_ts").dropDuplicates(["seq"])
    with_before = prefix_max(rows, FILE_ORDER, "unix_ts", "latest_before")
    late = with_before.filter(F.col("unix_ts") < F.col("latest_before"))
    return late.select("seq", "user_id", "movie_id", "unix_ts", "latest_before",
                       (F.col("latest_before") - F.col("unix_ts")).alias("lag_seconds"))
