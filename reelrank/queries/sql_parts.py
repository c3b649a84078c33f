"""DuckDB subqueries and expressions shared by the jobs' SQL statements."""

NON_NULL_ROWS = """(
    SELECT user_id, item_id, ts FROM train_ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
)"""

NUMBERED_VIEWS = f"""(
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, item_id) AS seq_no,
           count(*) OVER (PARTITION BY user_id) AS n
    FROM (SELECT DISTINCT * FROM {NON_NULL_ROWS})
)"""

NUMBERED_FIRST_VIEWS = f"""(
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, item_id) AS seq_no,
           count(*) OVER (PARTITION BY user_id) AS n
    FROM (SELECT user_id, item_id, min(ts) AS ts FROM {NON_NULL_ROWS} GROUP BY ALL)
)"""

SEEN_PAIRS = """(
    SELECT DISTINCT user_id, item_id FROM train_ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
)"""

FILM_GENRES = (
    "(SELECT DISTINCT item_id, genre FROM film_genres WHERE genre IS NOT NULL)"
)

PLAUSIBLE_YEARS = "(SELECT * FROM film_years WHERE release_year BETWEEN 1678 AND 2261)"

BEST_RANKS = """(
    SELECT model_name, user_id, item_id, min(list_rank) AS list_rank FROM model_rankings
    WHERE item_id IS NOT NULL AND list_rank BETWEEN 1 AND 20 GROUP BY ALL
)"""

RATING_TIMES = """(
    SELECT item_id, min(ts) AS first_ts, min(ts) FILTER (turn > 1) AS second_ts,
           count(*) FILTER (turn > 1) AS later_rows
    FROM (SELECT *, dense_rank() OVER (PARTITION BY item_id ORDER BY ts) AS turn
          FROM train_ratings WHERE item_id IS NOT NULL AND ts IS NOT NULL)
    GROUP BY item_id
)"""


def utc_timestamp(epoch_seconds: str = "ts") -> str:
    return f"make_timestamp({epoch_seconds} * 1000000)"


def credits(role: str) -> str:
    """Build a subquery of director or writer credits, dropping IDs that cannot be parsed."""
    return f"""(
        SELECT item_id, CAST(digits AS BIGINT) AS {role}_id
        FROM (SELECT item_id, trim(replace({role}, 'nm', ''), ' ') AS digits FROM film_{role}s)
        WHERE regexp_full_match(digits, '[0-9]{{1,18}}')
    )"""


def split_name(holdout_size: str) -> str:
    """Build a numbered row's split label, with `holdout_size` rows each for test and valid."""
    return f"""CASE WHEN seq_no = 1 THEN 'train' WHEN seq_no > n - {holdout_size} THEN 'test'
                    WHEN seq_no > n - 2 * {holdout_size} THEN 'valid' ELSE 'train' END"""


def numbered_sessions(views: str) -> str:
    return f"""(
        SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts, item_id) AS session_no
        FROM (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, item_id)
                                  <= 1800 THEN 0 ELSE 1 END AS opens FROM {views})
    )"""


def top_k_per_group(
    subquery: str, order_by: str, k: int = 10, by: str = "user_id"
) -> str:
    """Select the top `k` rows of `subquery` per group, adding `rank` after the grouping columns."""
    return f"""
        SELECT * FROM (
            SELECT {by},
                   CAST(row_number() OVER (PARTITION BY {by} ORDER BY {order_by}) AS INT) AS rank,
                   * EXCLUDE ({by})
            FROM ({subquery})
        ) WHERE rank <= {k}"""


def neighbours(pairs: str, k: int = 20) -> str:
    """Select each film's top `k` co-occurring films from distinct user-item `pairs`."""
    cooccurrence_counts = f"""
        SELECT a.item_id AS src_item, b.item_id AS dst_item, count(*) AS shared_users
        FROM {pairs} a JOIN {pairs} b ON a.user_id = b.user_id AND a.item_id <> b.item_id
        GROUP BY ALL"""
    return f"({top_k_per_group(cooccurrence_counts, 'shared_users DESC, dst_item', k, by='src_item')})"


def top_k_unseen(scores: str, seen: str = SEEN_PAIRS, k: int = 10) -> str:
    unseen = f"SELECT * FROM ({scores}) ANTI JOIN {seen} USING (user_id, item_id)"
    return top_k_per_group(unseen, "score DESC, item_id", k)


def neighbour_scores(pairs: str, weights: str) -> str:
    return f"""
        SELECT user_id, dst_item AS item_id, CAST(sum(shared_users) AS BIGINT) AS score
        FROM {pairs} p JOIN {weights} ON p.item_id = src_item GROUP BY user_id, dst_item"""


def usable_vectors(table: str) -> str:
    return f"""(
        SELECT * REPLACE (CAST(embedding AS DOUBLE[]) AS embedding) FROM {table}
        WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
    )"""
