"""DuckDB SQL fragments used to build the ``*_SQL`` reference queries.

The queries define expected results as simply as possible, using all-pairs comparisons where that is
clearest. They are meant for validating results on small tables, and Spark never runs them.
"""


def trim(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def parse_integer(expr: str, sql_type: str = "BIGINT") -> str:
    matches = f"regexp_full_match({trim(expr)}, '[+-]?[0-9]+')"
    return f"CASE WHEN {matches} THEN TRY_CAST({trim(expr)} AS {sql_type})::BIGINT END"


def number(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"TRY_CAST({trim(expr)} AS DOUBLE)"
    matches = f"regexp_full_match({trim(expr)}, '{pattern}')"
    return f"CASE WHEN {matches} AND isfinite({value}) THEN {value} END"


def year_month(epoch_seconds: str) -> str:
    return f"strftime(make_timestamp({epoch_seconds} * 1000000), '%Y%m')::INTEGER"


def hour_start(epoch_seconds: str) -> str:
    return f"floor({epoch_seconds} / 3600)::BIGINT * 3600"


def parse_ratings(table: str, text_col: str, separator: str) -> str:
    """Build SQL that adds the four rating fields and a rejection ``reason`` to each row of ``table``."""
    return f"""
        SELECT *, CASE WHEN {text_col} IS NULL THEN 'null_text'
                       WHEN len(f) < 4 THEN 'too_few_fields'
                       WHEN user_id IS NULL THEN 'bad_user_id'
                       WHEN product_id IS NULL THEN 'bad_product_id'
                       WHEN score IS NULL THEN 'bad_score'
                       WHEN ts IS NULL THEN 'bad_ts' END AS reason
        FROM (SELECT *, {parse_integer("f[1]")} AS user_id, {parse_integer("f[2]")} AS product_id,
                     {number("f[3]")} AS score, {parse_integer("f[4]", "INTEGER")} AS ts
              FROM (SELECT *, string_split({text_col}, '{separator}') AS f FROM {table}))"""


def events_cte(messages_table: str) -> str:
    return f"""events AS (
        SELECT message_id, arrived_at, user_id, product_id, score, ts
        FROM ({parse_ratings(messages_table, "payload", "|")}) WHERE reason IS NULL)"""


def monthly_overview(ratings_table: str) -> str:
    """Build SQL that joins each product's monthly rating counts to its overall count and mean score."""
    return f"""
        SELECT product_id, year_month, month_count, rating_count, avg_score
        FROM (SELECT product_id, {year_month("ts")} AS year_month, count(*) AS month_count
              FROM {ratings_table} GROUP BY ALL)
        JOIN (SELECT product_id, count(*) AS rating_count,
                     avg(score) FILTER (isfinite(score)) AS avg_score
              FROM {ratings_table} GROUP BY ALL) USING (product_id)"""


PARSED_RATING_LINES = parse_ratings("rating_lines", "line", ",")
PARSED_MESSAGES = parse_ratings("rating_messages", "payload", "|")
PARSED_PRODUCT_LINES = f"""
    SELECT *, CASE WHEN len(f) < 7 THEN 'too_few_fields'
                   WHEN product_id IS NULL THEN 'bad_product_id' END AS reason
    FROM (SELECT *, {parse_integer("f[1]")} AS product_id, {trim("f[2]")} AS name,
                 {trim("f[5]")} AS image_url, {trim("f[6]")} AS categories, {trim("f[7]")} AS tags
          FROM (SELECT *, string_split(line, '^') AS f FROM product_lines))"""

LOG_PAYLOADS = f"""
    SELECT *, CASE WHEN contains(line, 'PRODUCT_RATING_PREFIX:')
                   THEN {trim("split_part(line, 'PRODUCT_RATING_PREFIX:', 2)")} END AS payload
    FROM app_logs"""

EVENTS = events_cte("rating_messages")
LOADED_RATINGS = f"""loaded AS (
    SELECT user_id, product_id, score, ts FROM ({PARSED_RATING_LINES}) WHERE reason IS NULL)"""
PRODUCTS = f"products AS (SELECT * FROM ({PARSED_PRODUCT_LINES}) WHERE reason IS NULL)"
CATALOG = f"""{PRODUCTS}, catalog AS (
    SELECT * FROM products QUALIFY line_id = max(line_id) OVER (PARTITION BY product_id))"""

PRODUCT_STATISTICS = """product_statistics AS (
    SELECT product_id, count(*) AS rating_count, avg(score) FILTER (isfinite(score)) AS avg_score,
           row_number() OVER (ORDER BY count(*) DESC, product_id) AS popularity_rank
    FROM ratings GROUP BY product_id)"""

LIVE_ENTRIES = """live_entries AS (
    SELECT user_id, rank::INTEGER AS rank, entry.product_id, entry.score
    FROM (SELECT user_id, unnest(recs) AS entry, generate_subscripts(recs, 1) AS rank
          FROM live_recs))"""

EDGES = """edges AS (
    SELECT product_id, entry.product_id AS similar_id, arg_max(entry.score, place) AS similarity
    FROM (SELECT product_id, unnest(recs) AS entry, generate_subscripts(recs, 1) AS place
          FROM similarity_lists)
    WHERE entry.product_id IS NOT NULL AND isfinite(entry.score) GROUP BY ALL)"""

PREDICTIONS = """predictions AS (
    SELECT user_id, product_id, list_dot_product(u.features, p.features) AS prediction
    FROM user_factors u, product_factors p)"""

MODEL_LISTS = f"""{PREDICTIONS}, model_lists AS (
    SELECT user_id, row_number() OVER (
               PARTITION BY user_id ORDER BY prediction DESC, product_id)::INTEGER AS rank,
           product_id, prediction AS score
    FROM predictions WHERE prediction > 0 QUALIFY rank <= 20)"""

COSINES = """measured AS (
    SELECT *, sqrt(list_dot_product(features, features)) AS length FROM product_factors),
cosines AS (
    SELECT a.product_id, b.product_id AS similar_id,
           list_dot_product(a.features, b.features) / (a.length * b.length) AS similarity
    FROM measured a JOIN measured b ON a.product_id <> b.product_id
    WHERE a.length > 0 AND b.length > 0)"""

CACHED_HISTORY = f"""cached AS (
    SELECT * FROM (
        SELECT user_id, (place - 1)::INTEGER AS position,
               {parse_integer("split_part(entry, ':', 1)")} AS product_id,
               {number("split_part(entry, ':', 2)")} AS score
        FROM (SELECT TRY_CAST(list_key[8:] AS BIGINT) AS user_id, unnest(entries) AS entry,
                     generate_subscripts(entries, 1) AS place
              FROM recent_lists WHERE list_key = 'userId:' || TRY_CAST(list_key[8:] AS BIGINT)))
    WHERE product_id IS NOT NULL AND score IS NOT NULL)"""

LATEST_RATINGS = """newest_ratings AS (
    SELECT user_id, (row_number() OVER (PARTITION BY user_id
               ORDER BY ts DESC, product_id DESC, score DESC) - 1)::INTEGER AS position,
           product_id, score, ts
    FROM ratings WHERE isfinite(score) AND ts IS NOT NULL QUALIFY position < 21)"""

# The scoring CTEs below depend on ``requests`` (message_id, user_id, product_id), and on each
# request's ``seen`` products and ``history``.
ALL_REQUESTS = "requests AS (SELECT * FROM events)"
LATEST_REQUESTS = """requests AS (
    SELECT * FROM events
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, message_id DESC) = 1)"""

SEEN_IN_RATINGS = """seen AS (
    SELECT DISTINCT message_id, ratings.product_id FROM requests JOIN ratings USING (user_id))"""

AS_OF_NOW = f"""{CACHED_HISTORY}, {SEEN_IN_RATINGS}, history AS (
    SELECT message_id, position, cached.product_id, cached.score
    FROM requests JOIN cached USING (user_id) WHERE position < 21)"""

AS_OF_MESSAGE = """timeline AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY ts, message_id NULLS FIRST, product_id, score) AS step
    FROM (SELECT message_id, user_id, product_id, score, ts FROM events
          UNION ALL BY NAME
          SELECT * FROM ratings WHERE isfinite(score) AND ts IS NOT NULL)),
seen AS (
    SELECT own.message_id, (own.step - item.step)::INTEGER AS position, item.user_id,
           item.product_id, item.score, item.ts
    FROM timeline own JOIN timeline item ON own.user_id = item.user_id AND item.step <= own.step
    WHERE own.message_id IN (SELECT message_id FROM requests)),
history AS (SELECT * FROM seen WHERE position < 21)"""

SCORING = """neighbours AS (
    SELECT message_id, user_id, similar_id AS candidate_id, similarity
    FROM requests JOIN edges USING (product_id)),
unseen AS (
    SELECT n.* FROM neighbours n
    ANTI JOIN seen s ON s.message_id = n.message_id AND s.product_id = n.candidate_id),
candidates AS (
    SELECT message_id, row_number() OVER (
               PARTITION BY message_id ORDER BY similarity DESC, candidate_id)::INTEGER AS rank,
           user_id, candidate_id, similarity
    FROM unseen QUALIFY rank <= 20),
evidence AS (
    SELECT message_id, candidate_id, position, c.user_id, h.product_id AS rated_id,
           h.score AS rated_score, e.similarity, h.score > 3 AS is_high
    FROM candidates c JOIN history h USING (message_id)
    JOIN edges e ON e.product_id = candidate_id AND e.similar_id = h.product_id
    WHERE e.similarity >= 0.4),
priorities AS (
    SELECT *, base + log10(greatest(high_count, 1)) - log10(greatest(low_count, 1)) AS score
    FROM (SELECT message_id, user_id, candidate_id, avg(similarity * rated_score) AS base,
                 count(*) FILTER (is_high) AS high_count, count(*) FILTER (NOT is_high) AS low_count
          FROM evidence GROUP BY ALL)),
ranked AS (
    SELECT message_id, CASE WHEN candidate_id IS NULL THEN 0 ELSE row_number() OVER (
               PARTITION BY message_id ORDER BY round(p.score, 9) DESC, candidate_id)
           END::INTEGER AS rank,
           r.user_id, candidate_id AS product_id, high_count, low_count, p.score
    FROM requests r LEFT JOIN priorities p USING (message_id))"""

UPDATED_LIVE_LISTS = """
    SELECT user_id, rank, product_id, score FROM ranked
    UNION ALL
    SELECT user_id, coalesce(rank, 0), product_id, score
    FROM live_recs LEFT JOIN live_entries USING (user_id)
    WHERE user_id NOT IN (SELECT user_id FROM requests)"""
