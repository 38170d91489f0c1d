"""Jobs over review rows: message word counts, text search and answer delays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators import aggregates, udfs
from martlake.sources.extracts import Extracts


def review_word_count(reviews: DataFrame) -> DataFrame:
    """Tokens of review messages split at single spaces, with their counts."""
    return aggregates.word_count(reviews, "review_comment_message", " ")


def review_text_search(reviews: DataFrame, text: str = "entrega") -> DataFrame:
    """Number of review messages containing ``text`` (case-sensitive substring)."""
    return reviews.agg(F.count_if(F.col("review_comment_message").contains(text)).alias("matches"))


def word_review_scores(reviews: DataFrame,
                       words: Callable[[str], Iterable[str]] | None = None) -> DataFrame:
    """Reviews that use each word, and their mean score.

    ``words`` gives the words of one message; without it a message is split at
    single spaces, which needs no Python.
    """
    written = (reviews.where(F.col("review_comment_message").isNotNull())
               .select(F.col("review_comment_message").alias("message"),
                       F.col("review_score").cast("double").alias("score")))
    if words is None:
        used = written.select("score", F.explode(F.array_distinct(F.split("message", " ", -1))).alias("word"))
    else:
        used = udfs.flat_map_rows(
            written, lambda r: [{"score": r["score"], "word": w} for w in set(words(r["message"]))],
            "score double, word string")
    return used.groupBy("word").agg(F.count("*").alias("reviews"), F.avg("score").alias("avg_review_score"))


# A letter or decimal digit, then also marks that combine with it.
WORD = regex.compile(r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*")


@F.udtf(returnType="position int, phrase string", useArrow=True)
class Phrases:
    """Table function: every run of ``size`` words of a text, in lower case, with the place of its first word."""

    def eval(self, text: str, size: int) -> Iterator[tuple[int, str]]:
        words = WORD.findall(text.lower()) if text else []
        for i in range(len(words) - size + 1):
            yield i + 1, " ".join(words[i: i + size])


def review_phrases(reviews: DataFrame, size: int = 2) -> DataFrame:
    """The phrases of ``size`` words in each review message, one row per phrase and place.

    Case, punctuation and white space between words don't matter.  Messages
    with fewer words give no row.
    """
    spark = reviews.sparkSession
    spark.udtf.register("phrases", Phrases)
    return spark.sql("""SELECT review_id, order_id, position, phrase
                        FROM {reviews} AS r, LATERAL phrases(r.review_comment_message, {size})""",
                     reviews=reviews.where("review_comment_message is not null"), size=size)


MICROS_PER_HOUR = 3_600_000_000


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Per review score (NULL is its own group) over distinct reviews: the
    reviews, the answers stamped before the review was created, and the mean
    hours from creation to answer over the other reviews, rounded half up to
    2 places from exact microsecond totals."""
    distinct = reviews.dropDuplicates(["order_id", "review_id"])
    micros = F.timestamp_diff("MICROSECOND", F.col("review_creation_date"),
                              F.col("review_answer_timestamp"))
    agg = (distinct.select("review_score", micros.alias("_us"))
           .groupBy("review_score").agg(
               F.count(F.lit(1)).alias("reviews"),
               F.count_if(F.col("_us") < 0).alias("early_answers"),
               F.sum(F.when(F.col("_us") >= 0, F.col("_us").cast("decimal(38,0)"))).alias("_sum"),
               F.count_if(F.col("_us") >= 0).alias("_n")))
    hours_x100 = F.expr(
        f"(2 * _sum * 100 + cast(_n AS decimal(38,0)) * {MICROS_PER_HOUR}) "
        f"div (2 * cast(_n AS decimal(38,0)) * {MICROS_PER_HOUR})")
    return agg.select("review_score", "reviews", "early_answers",
                      F.when(F.col("_n") > 0, hours_x100 / F.lit(100)).cast("double")
                      .alias("avg_answer_hours"))


def run_review_response_time(spark: SparkSession, base: str) -> DataFrame:
    """Answer delays per review score."""
    return review_response_time(Extracts(spark, base).order_reviews)


def run_review_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of review messages split at single spaces."""
    return review_word_count(Extracts(spark, base).order_reviews)


def run_word_review_scores(spark: SparkSession, base: str) -> DataFrame:
    """Mean score of the reviews that use each word."""
    return word_review_scores(Extracts(spark, base).order_reviews)


def run_review_phrases(spark: SparkSession, base: str) -> DataFrame:
    """Phrases of two words in the review messages."""
    return review_phrases(Extracts(spark, base).order_reviews)


def run_review_text_search(spark: SparkSession, base: str, text: str = "entrega") -> DataFrame:
    """Number of review messages containing ``text``."""
    return review_text_search(Extracts(spark, base).order_reviews, text)


# DuckDB statements of the reports above, used as test oracles.
WORD_REVIEW_SCORES_SQL = """
SELECT word, count(*) AS reviews, avg(review_score) AS avg_review_score
FROM (SELECT review_score, unnest(list_distinct(string_split(review_comment_message, ' '))) AS word
      FROM order_reviews WHERE review_comment_message IS NOT NULL)
GROUP BY word
"""

REVIEW_PHRASES_SQL = r"""
WITH w AS (
  SELECT review_id, order_id, regexp_extract_all(lower(review_comment_message), '[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*') AS words
  FROM order_reviews WHERE review_comment_message IS NOT NULL),
p AS (SELECT *, unnest(range(1, len(words))) AS i FROM w)
SELECT review_id, order_id, CAST(i AS INTEGER) AS position, words[i] || ' ' || words[i + 1] AS phrase FROM p
"""

REVIEW_WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(review_comment_message, ' ')) AS word
      FROM order_reviews WHERE review_comment_message IS NOT NULL)
GROUP BY word
"""

REVIEW_TEXT_SEARCH_SQL = """
SELECT count(*) AS matches FROM order_reviews WHERE contains(review_comment_message, 'entrega')
"""

REVIEW_RESPONSE_TIME_SQL = """
WITH d AS (
  SELECT review_score, epoch_us(review_answer_timestamp) - epoch_us(review_creation_date) AS us
  FROM (SELECT DISTINCT * FROM order_reviews)),
a AS (
  SELECT review_score, count(*) AS reviews, count(*) FILTER (WHERE us < 0) AS early_answers,
         CAST(sum(us) FILTER (WHERE us >= 0) AS HUGEINT) AS s,
         CAST(count(*) FILTER (WHERE us >= 0) AS HUGEINT) AS n
  FROM d GROUP BY review_score)
SELECT review_score, reviews, early_answers,
       CASE WHEN n > 0 THEN ((2 * s * 100 + n * 3600000000) // (2 * n * 3600000000)) / 100.0 END
         AS avg_answer_hours
FROM a
"""

