"""Query plans for word counts, rankings, trends, topics and the word cloud."""

from pyspark.sql import DataFrame, SparkSession

from tickertalk.functions.times import epoch_to_date
from tickertalk.operators import cloud, sketches, terms, topics
from tickertalk.operators.dashboard import with_text_and_weight
from tickertalk.operators.posts import with_post_day
from tickertalk.plans import sql
from tickertalk.plans.inputs import load_metrics_history, load_repartitioned_posts
from tickertalk.sources.scratch import scratch_path
from tickertalk.sources.tables import (
    RAW_POSTS,
    STOP_WORDS,
    SUBMISSIONS,
    repartition_if_small,
)
from tickertalk.streaming.dashboard import DailyTopWords
from tickertalk.streaming.live import LiveWordCloud


def _load_corpus(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_repartitioned_posts(spark, data_dir), STOP_WORDS.load(spark, data_dir)


def _load_dated_corpus(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    posts, stop_words = _load_corpus(spark, data_dir)
    return with_post_day(posts), stop_words


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each post into lowercase tokens and remove stop words."""
    return terms.term_lists(*_load_corpus(spark, data_dir))


TOKENIZE_POSTS_SQL = f"""
    SELECT row_id, len(found)::INT AS token_count,
        [token FOR token IN found IF NOT list_contains(stop, token)] AS terms
    FROM (SELECT row_id, {sql.tokens("text")} AS found, (SELECT coalesce(list(word), []) FROM stop_words) AS stop
          FROM raw_posts)"""


def document_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse document-term matrix for all posts, with each term's vocabulary index."""
    return terms.document_term_matrix(*_load_corpus(spark, data_dir))


DOCUMENT_TERM_COUNTS_SQL = f"""
    SELECT row_id, term, dense_rank() OVER (ORDER BY term) - 1 AS term_index, count(*) AS n
    FROM {sql.terms("raw_posts")} GROUP BY row_id, term"""


def term_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total count and document frequency of each term, excluding stop words."""
    return terms.term_frequencies(*_load_corpus(spark, data_dir))


TERM_TOTALS_SQL = f"""
    SELECT term, count(*) AS n, count(DISTINCT row_id) AS posts FROM {sql.terms("raw_posts")} GROUP BY term"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words, excluding stop words."""
    return terms.top_n_terms(terms.term_counts(*_load_corpus(spark, data_dir)))


TOP_WORDS_SQL = f"""
    SELECT row_number() OVER (ORDER BY n DESC, term)::INT AS place, term, n FROM ({TERM_TOTALS_SQL})
    QUALIFY place <= 10"""


def top_words_by_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per community, excluding stop words."""
    counts = terms.term_counts(
        *_load_corpus(spark, data_dir), ["community"], few_groups=False
    )
    return terms.top_n_terms(counts, ["community"])


TOP_WORDS_BY_COMMUNITY_SQL = sql.top_terms(sql.terms("raw_posts"), "community")


def stream_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each day's ten most frequent words as posts arrive."""
    job = DailyTopWords(
        spark, scratch_path(spark, "top_words"), STOP_WORDS.load(spark, data_dir)
    )
    return job.catch_up(RAW_POSTS.path(data_dir))


STREAM_TOP_WORDS_SQL = sql.top_terms(sql.terms(sql.DATED_POSTS), "post_day")


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten terms with the highest day-over-day lift for each day."""
    return terms.find_trending_terms(*_load_dated_corpus(spark, data_dir))


TRENDING_TERMS_SQL = f"""
    WITH daily AS (SELECT post_day, term, count(*) AS n FROM {sql.terms(sql.DATED_POSTS)} GROUP BY ALL),
    growth AS (
        SELECT today.*, coalesce(yesterday.n, 0) AS previous_n, (today.n + 1) / (previous_n + 1) AS lift
        FROM daily today
        LEFT JOIN daily yesterday ON yesterday.term = today.term AND yesterday.post_day + 1 = today.post_day)
    SELECT post_day, row_number() OVER (PARTITION BY post_day ORDER BY lift DESC, n DESC, term)::INT AS place,
        term, n, previous_n, lift
    FROM growth QUALIFY place <= 10"""


def ticker_context_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in the posts that mention each ticker."""
    return terms.top_ticker_context_terms(*_load_corpus(spark, data_dir))


_MENTIONING_POSTS = f"(SELECT text, unnest(list_distinct({sql.tickers('text')})) AS stock FROM raw_posts)"
TICKER_CONTEXT_WORDS_SQL = sql.top_terms(
    f"(FROM {sql.terms(_MENTIONING_POSTS)} WHERE term <> lower(stock))", "stock"
)


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that make up at least 0.1% of the corpus without counting the full vocabulary."""
    return sketches.frequent_terms(*_load_corpus(spark, data_dir))


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model to the posts and compute each topic's daily share."""
    posts, stop_words = _load_corpus(spark, data_dir)
    return topics.daily_topics(
        posts.withColumn("post_day", epoch_to_date("created_utc")), stop_words
    )


def _cloud_tokens_sql(texts_sql: str) -> str:
    """Build CTEs that tokenize texts with a `row_id` and a `weight`, ending in the normalized `words` CTE."""
    return rf"""
        matched AS (
            SELECT row_id, weight, generate_subscripts(found, 1) AS pos,
                regexp_replace(unnest(found), '''[sS]$', '') AS spelling
            FROM (SELECT *, regexp_extract_all(text, '{sql.WORD_CHAR}(?:{sql.WORD_CHAR}|'')*') AS found FROM {texts_sql})),
        tokens AS (
            SELECT *, {sql.lower("spelling")} AS form FROM matched WHERE NOT regexp_full_match(spelling, '\p{{Nd}}+')),
        kept AS (SELECT * FROM tokens WHERE form NOT IN (SELECT word FROM stop_words)),
        words AS (
            SELECT *, if(form LIKE '%s' AND form NOT LIKE '%ss' AND form[:-2] IN (SELECT form FROM kept),
                form[:-2], form) AS word_key
            FROM kept)"""


def _phrases_sql(texts_sql: str) -> str:
    def log_likelihood(k: str, n: str, p: str) -> str:
        return f"(({k}) * ln(greatest({p}, 1e-10)) + ({n} - ({k})) * ln(greatest(1 - {p}, 1e-10)))"

    return f"""
        WITH {_cloud_tokens_sql(texts_sql)},
        forms AS (SELECT DISTINCT form, word_key, sum(weight) OVER (PARTITION BY word_key) AS uses FROM words),
        pairs AS (
            SELECT * FROM (
                SELECT weight, form AS one, lead(form) OVER (PARTITION BY row_id ORDER BY pos) AS two,
                    one || ' ' || two AS pair
                FROM tokens)
            WHERE one IN (SELECT form FROM kept) AND two IN (SELECT form FROM kept)),
        merged AS (
            SELECT if(pair LIKE '%s' AND pair NOT LIKE '%ss' AND pair[:-2] IN (SELECT pair FROM pairs),
                pair[:-2], pair) AS phrase, sum(weight)::BIGINT AS n
            FROM pairs GROUP BY 1),
        counted AS (
            SELECT phrase, n, x.word_key AS one, y.word_key AS two, x.uses AS a, y.uses AS b,
                (SELECT sum(weight) FROM words) AS total
            FROM merged JOIN forms x ON x.form = split_part(phrase, ' ', 1)
                JOIN forms y ON y.form = split_part(phrase, ' ', 2)),
        phrases AS (
            SELECT *, 2 * ({log_likelihood("n", "a", "n / a")} + {log_likelihood("b - n", "total - a", "(b - n) / (total - a)")}
                - {log_likelihood("n", "a", "b / total")} - {log_likelihood("b - n", "total - a", "b / total")}) AS score
            FROM counted WHERE total NOT IN (a, b) AND score > 30)"""


def _cloud_weights_sql(texts_sql: str) -> str:
    return f"""
        {_phrases_sql(texts_sql)}
        SELECT term, sum(n)::BIGINT AS n, sum(n) / max(sum(n)) OVER () AS weight
        FROM (
            SELECT word_key AS term, weight AS n FROM words
            UNION ALL SELECT phrase, n FROM phrases
            UNION ALL SELECT unnest([one, two]), -n FROM phrases)
        GROUP BY term HAVING sum(n) > 0 ORDER BY 2 DESC, term LIMIT 200"""


_PLAIN_TEXTS = "(SELECT row_id, text, 1 AS weight FROM raw_posts)"


def cloud_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words for the word cloud, merging case variants and plurals under the most common spelling."""
    return cloud.count_normalized_words(*_load_corpus(spark, data_dir))


CLOUD_WORD_COUNTS_SQL = f"""
    WITH {_cloud_tokens_sql(_PLAIN_TEXTS)}
    SELECT word_key, first(shown ORDER BY uses DESC, shown) AS word, sum(uses)::BIGINT AS n
    FROM (SELECT word_key, if(word_key = form, spelling, spelling[:-2]) AS shown, count(*) AS uses
          FROM words GROUP BY ALL)
    GROUP BY word_key"""


def cloud_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bigrams whose collocation score qualifies them as word cloud phrases."""
    return (
        cloud.WordCloud.of_posts(*_load_corpus(spark, data_dir))
        .phrases()
        .select("phrase", "n", "score")
    )


CLOUD_COLLOCATIONS_SQL = (
    f"{_phrases_sql(_PLAIN_TEXTS)} SELECT phrase, n, score FROM phrases"
)


def cloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word cloud's top 200 words and phrases with their relative weights."""
    return cloud.WordCloud.of_posts(*_load_corpus(spark, data_dir)).weights()


CLOUD_WEIGHTS_SQL = _cloud_weights_sql(_PLAIN_TEXTS)


def dashboard_cloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard word cloud from the metrics history, weighted by ticker mentions."""
    texts = with_text_and_weight(
        repartition_if_small(load_metrics_history(spark, data_dir), "metric_id")
    )
    return cloud.WordCloud.of_posts(
        texts, STOP_WORDS.load(spark, data_dir), "weight"
    ).weights()


DASHBOARD_CLOUD_WEIGHTS_SQL = _cloud_weights_sql(f"""(
        SELECT metric_id AS row_id, post_text AS text, greatest(len({sql.tickers("post_text")}), 1) AS weight
        FROM stored_metrics)""")


def live_word_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the followed community's word cloud, with phrases and most common spellings."""
    job = LiveWordCloud(
        spark, scratch_path(spark, "live_cloud"), STOP_WORDS.load(spark, data_dir)
    )
    return job.catch_up(SUBMISSIONS.path(data_dir))


_FOLLOWED_TEXTS = f"""(
    SELECT delivery_id AS row_id, selftext AS text, 1 AS weight
    FROM {sql.first_deliveries("id", "community = 'wallstreetbets'")})"""
LIVE_WORD_CLOUD_SQL = f"""
    WITH cloud AS ({_cloud_weights_sql(_FOLLOWED_TEXTS)}),
    {_cloud_tokens_sql(_FOLLOWED_TEXTS)},
    written AS (
        SELECT form, spelling FROM kept
        UNION ALL SELECT form || ' ' || lead(form) OVER post, spelling || ' ' || lead(spelling) OVER post FROM tokens
        WINDOW post AS (PARTITION BY row_id ORDER BY pos)
        QUALIFY form IN (SELECT form FROM kept) AND lead(form) OVER post IN (SELECT form FROM kept))
    SELECT term, first(shown ORDER BY uses DESC, shown) AS spelling, n, weight
    FROM (
        SELECT term, n, weight, if(form = term, spelling, spelling[:-2]) AS shown, count(*) AS uses
        FROM cloud JOIN written ON form = term OR (form = term || 's' AND term NOT LIKE '%s') GROUP BY ALL)
    GROUP BY ALL"""
