"""Generate small input tables from short lists of edge-case values to force ties and collisions.

All data is synthetic, including the deliberately corrupted documents and files.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chartmill.schemas import ARTIST_SUMMARY_SCHEMA, TRACK_FACT_SCHEMA
from chartmill.sources.tables import INPUT_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

TITLES = [
    None,
    "",
    " ",
    "Alpha",
    " Alpha ",
    "alpha",
    "ÉCHO",
    "e\u0301cho",
    "NA",
    "null",
    "#1",
]
TITLES += [
    'say "hi", twice',
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "tab\t",
    "🌙",
    "～",
    "x" * 5000,
]
ARTISTS = [
    None,
    "",
    " ",
    "Ana",
    "Ana",
    "Ana",
    "Ana ",
    " Ana",
    "ANA",
    "Ana\u00a0",
    "Ana\t",
    "DJ Bo",
]
ARTISTS += [
    "Zoé",
    "Zoe\u0301",
    "Ana & Cy",
    "Cy feat. Di",
    "Di, Ed & Fay",
    "Ana & Ana",
    " & ",
]
ARTISTS += ["🌙", "～", "Fay & Gil", "Gil & Hal", "Ida & Jo", "Ida FEAT. Jo", "Ёлка"]
GENRES = [None, "", " ", "Glow Pop", "Glow Pop", " Glow Pop", "glow pop", "Tundra Folk"]
GENRES += ["All", "霧歌", "Porch, Field & Barn", "A", "B", "C", "D", "E"]
RELEASES = [
    None,
    "",
    "2026",
    "2026-1-5",
    "2026-02-30",
    "soon",
    " 2026-01-01",
    "1975-06-01",
]
RELEASES += [
    "2026-02-06",
    "2026-02-05",
    "2025-03-08",
    "2025-03-07",
    "2026-03-01T23:30:00-07:00",
]
RELEASES += ["2027-01-01", "2026-02-20"]
PRICES = [None, 0.0, -0.5, 0.99, 0.99, 1.28, 1.29, 1.29, 250.0]
TRACK_IDS = [None, "", " 1", "01", *map(str, range(1, 25))]
RAW_MARKETS = [None, "", "us", "us", "us", "us", "gb", "gb", "US", "gb ", "fr"]
CHART_MARKETS = {1: "gb", 2: "us", 3: "us", 4: "fr", 5: "au", 6: "gb"}

# This local time falls in the hour skipped by the US daylight saving transition.
DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30)
FIRST_WEEK = date(2026, 1, 18)

BAD_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<html></html>",
    '{"feed": {"entry": [',
    '{"feed": {"entry": []}} junk',
    '{"feed": {"entry": []}}{}',
    '{"feed": {"entry": []}}, "end of chart document"',
    '{"feed": {"entry": []}}, "0"]',
    "{'feed': {'entry': []}}",
    '{"error": 404}',
    '{"feed": 3}',
    '{"Feed": {"entry": []}}',
    '{"feed": {"entry": null}}',
    '{"feed": {"entry": {"im:name": {"label": "Lone"}}}}',
    '{"feed": {"entry": [1, null, {"extra": null}]}}',
    '{"feed": {"entry": [{}]}}',
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "chart_sources": _generate_chart_sources(),
        "chart_feeds": _generate_chart_feeds(rng),
        "chart_entries": _generate_chart_entries(rng),
        "raw_tracks": _generate_raw_rows(rng, 400, loads=(0, 1, 2)),
        "raw_artists": _generate_raw_rows(rng, 200, loads=(0, 2, 3)),
        "dashboard_files": _generate_dashboard_files(rng),
        "dashboard_selections": _generate_selections(rng),
    }


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet; tables missing from `rows_by_table` are written empty."""
    for name, column_types in INPUT_SCHEMAS.items():
        schema = pa.schema(
            [(column, ARROW_TYPES[dtype]) for column, dtype in column_types.items()]
        )
        table = pa.Table.from_pylist(rows_by_table.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_track(rng: random.Random) -> dict:
    return {
        "track_id": rng.choice(TRACK_IDS),
        "track_name": rng.choice(TITLES),
        "artist_name": rng.choice(ARTISTS),
        "album_name": rng.choice(TITLES),
        "genre": rng.choice(GENRES),
        "release_date": rng.choice(RELEASES),
        "price": rng.choice(PRICES),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 20
    return rng.sample(rows, len(rows))


def _feed_url(chart_id: int) -> str:
    return f"https://charts.example/{CHART_MARKETS.get(chart_id, 'us')}/{chart_id}/json"


def _generate_chart_sources() -> list[dict]:
    listing_offsets = {1: -30, 2: 0, 3: 10, 4: 21, 5: 400, 9: 35}
    return [
        {
            "chart_id": chart_id,
            "chart_market": CHART_MARKETS.get(chart_id, "us"),
            "feed_url": _feed_url(chart_id),
            "listed_on": FIRST_WEEK + timedelta(days),
        }
        for chart_id, days in listing_offsets.items()
    ]


def _generate_chart_entries(rng: random.Random) -> list[dict]:
    rows = []
    feed_ids = iter(rng.sample(range(1000), 1000))
    for week in (0, 1, 2, 3, 5, 6, 7, 8):
        snapshot_date = FIRST_WEEK + timedelta(weeks=week)
        for chart_id, market in CHART_MARKETS.items():
            for _ in range(rng.choice((0, 1, 1, 1, 1, 2))):
                base_time = datetime.combine(snapshot_date, DST_GAP_TIMESTAMP.time())
                fetch = {
                    "feed_id": next(feed_ids),
                    "chart_id": chart_id,
                    "snapshot_date": snapshot_date,
                    "chart_market": market,
                    "market_order": ["us", "gb", "au", "fr"].index(market),
                    "extracted_at": base_time + timedelta(rng.choice((0, 0, 0, 1, 8))),
                    "loaded_at": base_time + timedelta(rng.choice((0, 0, 20, 45))),
                }
                positions = [
                    *range(rng.randint(1, 9)),
                    *rng.sample((49, 50, 63, 64, 130), 2),
                ]
                rows += [
                    {**fetch, "entry_pos": pos, **_random_track(rng)}
                    for pos in positions
                ]
    return _with_duplicates(rng, rows)


def _random_feed_entry(rng: random.Random) -> dict:
    track = _random_track(rng)
    amount = rng.choice((None, "", "0", "1.29", " 0.99 ", "-1", "+.5", "1e0", "2."))
    optional_fields = {
        "im:collection": rng.choice(
            ({}, None, {"im:name": {"label": track["album_name"]}})
        ),
        "im:price": rng.choice(({}, {"attributes": {"amount": amount}})),
        "im:releaseDate": rng.choice(({}, {"label": track["release_date"]})),
        "rights": rng.choice((None, {"label": "Some"})),
        "IM:NAME": {"label": "Not the title"},
    }
    return {
        **{key: value for key, value in optional_fields.items() if rng.random() < 0.8},
        "id": {"attributes": {"im:id": track["track_id"]}},
        "im:name": {"label": track["track_name"]},
        "im:artist": {"label": track["artist_name"]},
        "category": {"attributes": {"label": track["genre"]}},
    }


def _generate_chart_feeds(rng: random.Random) -> list[dict]:
    def serialize_feed(entries: list[dict]) -> str:
        json_options = {
            "indent": rng.choice((None, 1)),
            "ensure_ascii": rng.random() < 0.5,
        }
        return json.dumps({"feed": {"entry": entries}}, **json_options)

    def make_valid_body() -> str:
        return serialize_feed(
            [_random_feed_entry(rng) for _ in range(rng.choice((0, 3, 8, 8, 53)))]
        )

    bad_prices = ["1,29", " ", "NaN", "1d", "1.29\n"]
    bad_entries = [
        {**_random_feed_entry(rng), "im:price": {"attributes": {"amount": price}}}
        for price in bad_prices
    ]
    bad_bodies = BAD_BODIES + [serialize_feed([entry]) for entry in bad_entries]
    # (week, chart_id, minute, body). Bad bodies are retried, except one each in weeks 7 and 9.
    fetches = [(rng.choice((8, 10)), rng.randint(1, 6), 0, body) for body in bad_bodies]
    fetches += [(7, 1, 9, "<html>"), (9, 2, 9, "")]
    for week in (7, 8, 9, 10):
        fetches += [
            (week, chart_id, rng.choice((1, 2)), make_valid_body())
            for chart_id in (*CHART_MARKETS, 2, 3)
        ]
    rows = []
    for feed_id, (week, chart_id, minute, body) in enumerate(
        rng.sample(fetches, len(fetches))
    ):
        snapshot_date = FIRST_WEEK + timedelta(weeks=week)
        base_time = datetime.combine(
            snapshot_date, DST_GAP_TIMESTAMP.time()
        ) + timedelta(minutes=minute - 1)
        rows.append(
            {
                "feed_id": feed_id,
                "chart_id": chart_id,
                "feed_url": _feed_url(chart_id),
                "snapshot_date": snapshot_date,
                "fetched_at": base_time + timedelta(microseconds=rng.choice((0, 120))),
                "landed_at": base_time + timedelta(rng.choice((0, 0, 15))),
                "body": body,
            }
        )
    return rows


def _generate_raw_rows(
    rng: random.Random, count: int, loads: tuple[int, ...]
) -> list[dict]:
    offsets = [
        timedelta(0),
        timedelta(0),
        timedelta(microseconds=10),
        timedelta(days=-20),
    ]
    rows = [
        {
            **_random_track(rng),
            "chart_market": rng.choice(RAW_MARKETS),
            "extracted_at": (DST_GAP_TIMESTAMP + rng.choice(offsets)).isoformat(),
            "loaded_at": DST_GAP_TIMESTAMP
            + timedelta(weeks=rng.choice(loads), microseconds=123456),
        }
        for _ in range(count)
    ]
    # Add tracks with dedicated ids that later loads repeat, update or omit.
    for index, row in enumerate(rows[:30]):
        for load in rng.sample(loads, 2):
            loaded_at = DST_GAP_TIMESTAMP + timedelta(weeks=load, microseconds=123456)
            price = rng.choice((row["price"], row["price"], 0.69))
            rows.append(
                {
                    **row,
                    "track_id": f"own{index}",
                    "loaded_at": loaded_at,
                    "price": price,
                }
            )
    return _with_duplicates(rng, rows)


def _generate_dashboard_files(rng: random.Random) -> list[dict]:
    numbers = ["", "175.0", "-3", "12", "2.5", "unknown", "1e2", "NaN", "9999999999"]
    timestamps = [
        "",
        "2026-03-08 02:30:00",
        "2025-07-01 10:00:00.25",
        "2025-02-30 00:00:00",
        "2025",
    ]
    string_pools = {
        "chart_market": RAW_MARKETS,
        "market": RAW_MARKETS,
        "artist_name": ARTISTS,
    }
    string_pools |= {
        "track_genre": GENRES,
        "release_category": ["new_release", "recent", None],
    }
    titles, rows = [*TITLES, "ends\r", "\r"], []
    for file_id in range(24):
        file_name, schema = rng.choice(
            (("tracks.csv", TRACK_FACT_SCHEMA), ("artists.csv", ARTIST_SUMMARY_SCHEMA))
        )
        extra_columns = ["genre", "market", "name", "artist", "Price", "odd,\nname"]
        header = [
            column
            for column in dict.fromkeys([*schema, *extra_columns])
            if rng.random() < 0.8
        ]
        header += [f"unused{index}" for index in range(rng.choice((0, 0, 0, 40)))]
        rng.shuffle(header)
        header = (
            [*(f"lead{index}" for index in range(27)), "", *header]
            if file_id < 4
            else header
        )
        pools = [
            {
                "string": string_pools.get(column, titles),
                "timestamp_ntz": timestamps,
            }.get(schema.get(column, "string"), numbers)
            for column in header
        ]
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=rng.choice(("\n", "\r\n")),
            quoting=rng.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL)),
        )
        writer.writerow(header)
        for _ in range(rng.choice((0, 12, 12, 12))):
            record = [rng.choice(pool) for pool in pools]
            writer.writerow(
                rng.choice((record, record, record, record[:3], [*record, "x"], []))
            )
        body = rng.choice((buffer.getvalue(), buffer.getvalue().rstrip("\r\n")))
        rows.append({"file_id": file_id, "file_name": file_name, "body": body})
    return [*rows, {"file_id": -1, "file_name": "tracks.csv", "body": ""}]


def _generate_selections(rng: random.Random) -> list[dict]:
    patterns = [None, "", "écho", "^dj ", "ALPHA|pop", "(", "[a", " & ", "ёЛКА", "^$"]
    return [
        {
            "selection_id": selection_id,
            "chart_market": rng.choice((None, "All", "All", "us", "US", "", "nowhere")),
            "genre": rng.choice((None, "All", "All", "Glow Pop", "")),
            "release_category": rng.choice((None, "All", "All", "catalogue", "Recent")),
            "search_text": rng.choice(patterns),
        }
        for selection_id in range(80)
    ]
