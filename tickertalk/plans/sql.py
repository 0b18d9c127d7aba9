"""Building blocks for the DuckDB statements that stand beside the queries.

Each statement says in the plainest way what its query returns, with no thought for scale. The
tests run both and compare them; nothing else in the library uses the statements.
"""

WORD_CHAR = r"[\p{L}\p{N}_]"
TICKER_LIST = "['GME', 'AMC', 'TSLA', 'AAPL', 'MSFT', 'AMZN', 'NFLX', 'FB']"
SENTIMENTS = "['positive', 'negative', 'neutral']"

VALID_TIME = "(created_utc > -1 AND created_utc < 253402300800)"
EPOCH_SECONDS = f"CASE WHEN {VALID_TIME} THEN trunc(created_utc)::BIGINT END"
CREATED_TIMESTAMP = f"make_timestamp({EPOCH_SECONDS} * 1000000)"
CREATED_DATE = f"strftime({CREATED_TIMESTAMP}, '%Y-%m-%d %H:%M:%S')"
POST_DAY = f"{CREATED_TIMESTAMP}::DATE"
STORED_DAY = "make_timestamp(epoch_us(stored_at))::DATE"

DATED_POSTS = f"(SELECT *, {POST_DAY} AS post_day FROM raw_posts WHERE {VALID_TIME})"
HOURLY_POSTS = """(
    SELECT *, created_utc - (created_utc % 3600 + 3600) % 3600 AS hour_start
    FROM raw_posts WHERE created_utc IS NOT NULL)"""
POSTS_WITH_HIGH_WATER_MARK = """(
    SELECT *, greatest('2020-01-01 00:00:00', max(created_date) OVER (
        ORDER BY arrival_batch RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)) AS mark
    FROM raw_posts)"""
TRUE_LABELS = """(
    SELECT row_id, first(label ORDER BY votes DESC, label) AS true_label
    FROM (SELECT row_id, label, count(*) AS votes FROM sentiment_labels
          WHERE label IN ('positive', 'negative', 'neutral') GROUP BY ALL)
    GROUP BY row_id)"""

USERS = f"regexp_extract_all(coalesce(text, ''), '/u/({WORD_CHAR}+)', 1)"
COMMUNITIES = f"regexp_extract_all(coalesce(text, ''), '/r/({WORD_CHAR}+)', 1)"
URLS = "regexp_extract_all(coalesce(text, ''), 'https?://[!$-_a-z]+')"


def lower(text: str) -> str:
    """Full Unicode lower-casing; DuckDB's own knows neither the dotted I nor the final sigma."""
    dotted = f"replace(coalesce({text}, ''), chr(304), 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def has_text(text: str) -> str:
    return rf"regexp_matches(coalesce({text}, ''), '[^\pZ\t-\r\x85]')"


def tickers(text: str) -> str:
    words = f"regexp_extract_all(coalesce({text}, ''), '{WORD_CHAR}+')"
    return f"[word FOR word IN {words} IF list_contains({TICKER_LIST}, word)]"


def keyword_count(word: str) -> str:
    return f"len([word FOR word IN regexp_extract_all(coalesce(text, ''), '{WORD_CHAR}+') IF lower(word) = '{word}'])"


def tokens(text: str) -> str:
    return f"regexp_extract_all({lower(text)}, '{WORD_CHAR}{{2,}}')"


def digest(text: str) -> str:
    return f"('0x' || md5(coalesce({text}, ''))[:8])::BIGINT"


def sentiment(text: str) -> str:
    return f"{SENTIMENTS}[{digest(text)} % 3 + 1]"


def first_deliveries(key: str, condition: str = "true") -> str:
    return f"""(
        SELECT * FROM submissions WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY delivery_id) = 1)"""


def terms(posts: str, text: str = "text") -> str:
    """The posts, once per occurrence of a non-stop `term`."""
    return f"""(
        SELECT * FROM (SELECT * EXCLUDE ({text}), unnest({tokens(text)}) AS term FROM {posts})
        WHERE term NOT IN (SELECT word FROM stop_words))"""


def unnest_stocks(posts: str, text: str = "text") -> str:
    """The posts, once per occurrence of a `stock`."""
    return f"(SELECT * EXCLUDE ({text}), unnest({tickers(text)}) AS stock FROM {posts})"


def unnest_entities(posts: str) -> str:
    """The posts, once per occurrence of an `entity`, with its `kind` and `pos`."""
    kinds = {"user": USERS, "community": COMMUNITIES, "url": URLS}
    lists = " UNION ALL ".join(
        f"SELECT * EXCLUDE (text), '{kind}' AS kind, {found} AS found FROM {posts}"
        for kind, found in kinds.items()
    )
    return f"""(
        SELECT * EXCLUDE (found), unnest(found) AS entity, generate_subscripts(found, 1)::INT AS pos
        FROM ({lists}))"""


def top_terms(occurrences: str, group: str) -> str:
    return f"""
        SELECT {group}, row_number() OVER (PARTITION BY {group} ORDER BY n DESC, term)::INT AS place, term, n
        FROM (SELECT {group}, term, count(*) AS n FROM {occurrences} GROUP BY ALL) QUALIFY place <= 10"""


ENTITY_METRICS = f"""
    list_unique(flatten(list({USERS})))::BIGINT AS mentioned_users,
    list_unique(flatten(list({COMMUNITIES})))::BIGINT AS referenced_posts,
    list_unique(flatten(list({URLS})))::BIGINT AS urls_shared,
    sum({keyword_count("nvda")})::BIGINT AS nvidia_count,
    sum({keyword_count("aapl")})::BIGINT AS aapl_count,
    sum({keyword_count("elon")})::BIGINT AS elon_count"""
METRICS = f"count(*) AS posts, {ENTITY_METRICS}"
