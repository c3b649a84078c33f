"""Small synthetic test datasets. All titles, credits and malformed lines are fictional."""

import json
import random
from datetime import UTC, datetime, timedelta
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.sources.tables import SCHEMAS

DAY = 86_400
START = 1_546_300_800
FEED_START = START + 800 * DAY

HOT_USER = 7
USERS = [0, -5, 2**62, *range(100, 127)]
FILMS = [0, -3, 2**62 + 1, *range(10, 380, 10)]
MODELS = [
    "ease",
    "admmslim",
    "gru4rec",
    "recvae",
    "s3rec",
    "bpr",
    "EASE",
    "",
    "a/b=1",
    "007",
]
GENRES = [
    "Drama",
    "drama",
    "Drama ",
    "Comedy",
    "Sci-Fi",
    "Épopée",
    "",
    'a,"b"\t`c`.d',
    "🎞",
    "ｚ",
]
CREDITS = [
    "nm0000001",
    "nm01",
    " nm22 ",
    "3nm3",
    "nm0",
    "NM4",
    "nm",
    "",
    None,
    "nm5\n",
    "nm٣",
]
TITLES = [
    "Abc (2007-2009)",
    "2201: Abc (1400 Def) (2004)",
    "Abc 1999",
    "Abc (12345) (199)",
    "(2019",
    'Say "when", \\ then\tstop (2018) ',
    '"',
    "",
    "two\nlines (2020)",
    "# жуврэл " * 400,
]

UPLOADS = {
    (1, "train_ratings.csv"): [
        "user,item,time",
        "1,2,3",
        "1,2,3",
        ' 004 , 5,"6"',
        "",
        " ",
        '" 1",2,3',
        ' "1",2,3',
        "1,2",
        "1,2,3,",
        "1,2,3\r",
        "1,-2,3",
        "1 1,2,3",
        "1" * 19 + ",2,3",
        "9" * 18 + ",0,0",
        "user,item,time",
        '"a,""b""",c,"open, to the end',
        '"' + '""x' * 5_000,
    ],
    (1, "titles.tsv"): [
        "item\ttitle",
        "10\tOld news",
        "10\tNewer ",
        '9000\t"Tab\there ""quoted"" \\"',
        '9001\tbare "inner" quotes',
        '9002\t""',
        '9003\t"open',
        "9004\ta\tb",
        "9005\t",
        "x\ty",
        "9006",
        "",
        "0\tAbc (2007-2009)",
    ],
    (1, "item_attributes.json"): [
        '{"1": [2, 2, null, -3], "01": [2], "x": [4], "5": null, "6": []}',
        '{"1": [2], "1": [7]}',
        '{"1": [1.5]}',
        '{"1": ["2"]}',
        '{"1": [2], "2": 5}',
        '{"1": [2]} and more',
        '[{"1": [2]}]',
        "{'1': [2]}",
        '{"1": [2], "2": [',
        json.dumps({'odd "}" key': [1], "8": [2**40]}),
        "null",
        "{}",
        "",
    ],
    (1, "old/train_ratings.csv"): ["user,item,time", "8,8,8"],
    (1, "GENRES.TSV"): ["item\tgenre"],
    (1, "titles.tsv.bak"): ["item\ttitle", "10\tStale"],
    (1, "blank.csv"): ["", ""],
    (2, "train_ratings.csv"): ["", "7,7,7", "8,8,8"],
    (2, "years.csv"): ['item, year ,"a, ""b""",', "1,2,3,4", "1,2"],
    (2, "years.tsv"): ["item\tyear"],
    (2, "_50% + é.csv"): ["a", "b", "b,c"],
    (10, "titles.tsv"): ["item\ttitle", "9001\tFrom the newest batch"],
    (-1, "train_ratings.csv"): ["user,item,time", "5,5,5"],
}


def arrival_time(ts: int, delay_seconds: float) -> datetime:
    return datetime.fromtimestamp(ts, UTC) + timedelta(seconds=delay_seconds)


def _generate_view_log(
    rng: random.Random, start_ts: int, n_days: int, n_sessions: int
) -> list[tuple]:
    rows = []
    for _ in range(n_sessions):
        user = HOT_USER if rng.random() < 1 / 3 else rng.choice(USERS)
        ts = start_ts + rng.randrange(n_days * DAY)
        for _ in range(rng.choice([1, 2, 3, 14])):
            ts += rng.choice([0, 1, 9, 10, 600, 1800, 1800, 1801])
            row = [user, FILMS[int(len(FILMS) * rng.random() ** 2)], ts]
            if rng.random() < 0.06:
                row[rng.randrange(3)] = None
            rows += [tuple(row)] * rng.choice([1, 1, 1, 2])
    return rows


def _random_vector(rng: random.Random) -> list[float]:
    return [rng.randrange(-64, 64) / 64 for _ in range(64)]


def _vectors(rng: random.Random, ids: list[int]) -> list[tuple]:
    duplicate = _random_vector(rng)
    invalid_vectors = [
        [value, *duplicate[1:]] for value in (float("nan"), float("-inf"), None)
    ]
    edge_cases = [
        duplicate,
        duplicate,
        [0.0] * 64,
        None,
        [],
        duplicate[:32],
        *invalid_vectors,
    ]
    return list(
        zip(ids, [*(_random_vector(rng) for _ in ids[len(edge_cases) :]), *edge_cases])
    )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all input tables with key skew, nulls, duplicates, ties, extreme ids and malformed text."""
    rng = random.Random(1)
    view_log = _generate_view_log(rng, START, 800, 170)
    view_log += [
        (1, 10, -1),
        (2, 10, START),
        (2, 20, START),
        (3, 20, None),
        (4, 999, START),
    ]
    view_log += [(5, film, START + 1) for film in (*FILMS, 999)] + [
        (None, None, None)
    ] * 2
    delays = [0, -300, 5, 5, 7_000, 80_000, DAY, DAY + 1e-6, 400 * DAY]
    events = (
        _generate_view_log(rng, FEED_START, 2, 50)
        + view_log[:15]
        + [(9_000, 888, FEED_START), (1, 10, -DAY)]
    )
    events += rng.sample(events, 20)
    rng.shuffle(events)
    feed = [
        (offset, *row, arrival_time(row[2] or FEED_START, rng.choice(delays)))
        for offset, row in enumerate(events)
    ]
    edge_case_scores = [None, float("nan"), float("inf"), 0.5, 0.5]
    rankings = [
        (
            user,
            model,
            rng.randrange(-1, 24),
            rng.choice([*FILMS, None, 777]),
            (
                0.1
                if user == 0
                else rng.choice(
                    [*edge_case_scores, *(rng.gauss(0, 3) for _ in range(20))]
                )
            ),
        )
        for model in MODELS
        for user in rng.sample([*USERS[:12], HOT_USER, 9_000], 11)
        for _ in range(rng.choice([1, 12, 60]))
    ]
    heldout = [
        (
            rng.choice([*USERS[:10], HOT_USER, HOT_USER, HOT_USER, 9_000, None]),
            rng.choice([*FILMS, None]),
            rng.choice([START, FEED_START + 2 * DAY, None]),
            rng.choice(["public", "public", "private", "Public"]),
        )
        for _ in range(200)
    ]
    years = [
        2018,
        2019,
        2019,
        2020,
        2020,
        2021,
        None,
        0,
        -1,
        1677,
        1678,
        2261,
        2262,
        20170,
    ]

    def sample_film_attributes(values: list) -> list[tuple]:
        return [
            (film, rng.choice(values))
            for film in FILMS
            for _ in range(rng.randrange(5))
        ]

    return {
        "train_ratings": view_log,
        "rating_feed": feed,
        "heldout_ratings": heldout,
        "model_rankings": [*rankings, (0, "lists nothing", 21, 10, 1.0)],
        "user_vectors": _vectors(rng, [5, HOT_USER, 9_000, *USERS]),
        "film_vectors": _vectors(rng, [555, *FILMS]),
        "upload_lines": [
            (*file_key, line_number, line)
            for file_key, lines in UPLOADS.items()
            for line_number, line in reversed(list(enumerate(lines, 1)))
        ],
        "film_titles": list(zip([*FILMS[:-3], 555], cycle(TITLES))),
        "film_years": [(film, rng.choice(years)) for film in FILMS[::2] + FILMS[11::2]],
        "film_genres": [
            *sample_film_attributes([*GENRES, None]),
            (555, "Never watched"),
        ],
        "film_directors": sample_film_attributes(
            [*CREDITS, "nm" + "9" * 18, "nm" + "9" * 19]
        ),
        "film_writers": sample_film_attributes(CREDITS),
    }


def make_clustered_tables(n_users: int = 300) -> dict[str, list[tuple]]:
    """Build four genre clusters of 40 films. Each user views 12 consecutive films in one, wrapping around."""
    rng, films = random.Random(2), range(160)
    view_log = []
    for user in range(n_users):
        cluster, offset = user % 4, rng.randrange(40)
        view_log += [
            (user, cluster * 40 + (offset + step) % 40, START + step)
            for step in range(12)
        ]
    view_log += [
        (0, None, START),
        (None, 1, START),
        (1, 159, None),
        (-1, 0, START),
        *view_log[:5],
    ]
    return {
        "train_ratings": view_log,
        "film_titles": [
            (film, f"Ring{film // 40} part{film // 8} (2001)") for film in films[1:]
        ],
        "film_years": [(film, 1990 + film // 10) for film in films[::2]],
        "film_genres": [(film, f"genre {film // 40}") for film in films[2:]]
        + [(0, None)],
        "film_directors": [(film, f"nm{film // 5}") for film in films[3:]]
        + [(1, "unknown")],
        "film_writers": [],
    }


def write_table(rows: list[tuple], name: str, path: Path) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(tables: dict[str, list[tuple]], output_dir: Path) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        write_table(rows, name, output_dir / f"{name}.parquet")
    return str(output_dir)
