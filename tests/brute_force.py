"""Brute-force Python checks for queries that have no reference SQL statement.

Each check is named after its query and takes the query's result rows and a DuckDB connection
with the input tables.
"""

import csv
import io
import math
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from difflib import SequenceMatcher
from itertools import combinations

import numpy as np

from chartmill.catalogue import load_statement
from chartmill.dashboard.filters import FILTER_COLUMNS, LIST_COLUMNS
from chartmill.schemas import ARTIST_SUMMARY_SCHEMA, TRACK_FACT_SCHEMA
from tests.support import assert_same_rows

LEGACY_HEADERS = {"track_genre": "genre", "chart_market": "market"}
LEGACY_HEADERS |= {"track_name": "name", "artist_name": "artist"}
RELEASE_COLUMNS = ("release_date", "earliest_release", "latest_release")


def track_csv_load(rows, db):
    records = _read_csv_records(db, "tracks.csv", TRACK_FACT_SCHEMA, LEGACY_HEADERS)
    assert_same_rows(
        rows, [(file_id, *record.values()) for file_id, _, record in records]
    )


def filter_artists(rows, db):
    expected = [
        (file_id, *record.values())
        for file_id, header, record in _read_csv_records(
            db, "artists.csv", ARTIST_SUMMARY_SCHEMA, {}
        )
        if record["chart_market"] == "us" or "chart_market" not in header
    ]
    assert_same_rows(rows, expected)


def dashboard_page(rows, db):
    tracks = [
        record
        for _, _, record in _read_csv_records(
            db, "tracks.csv", TRACK_FACT_SCHEMA, LEGACY_HEADERS
        )
    ]
    columns = {name: [track[name] for track in tracks] for name in TRACK_FACT_SCHEMA}
    ages = [age for age in columns["days_since_release"] if age is not None]
    kpis = {
        "row_count": len(tracks),
        "total_tracks": len(set(columns["track_name"])),
        "unique_artists": len(set(columns["artist_name"])),
        "genres": len(set(columns["track_genre"]) - {None}),
        "avg_days": round(sum(ages) / len(ages)) if ages else None,
        "new_releases": columns["release_category"].count("new_release"),
    }
    expected = [("kpi", label, None, value) for label, value in kpis.items()]
    for panel, keys, limit in [
        ("top_artists", ["artist_name"], 15),
        ("top_genres", ["track_genre"], 10),
        ("market_genres", ["chart_market", "track_genre"], 20),
        ("release_mix", ["release_category", "chart_market"], None),
        ("price_tiers", ["price_tier"], None),
    ]:
        counts = Counter()
        for track in tracks:
            if all(track[key] is not None for key in keys):
                counts[tuple(track[key] for key in keys)] += (
                    track["track_name"] is not None
                )
        for labels in sorted(counts, key=lambda labels: (-counts[labels], labels))[
            :limit
        ]:
            expected.append((panel, *(*labels, None)[:2], counts[labels]))
    min_age = min(ages, default=0)
    max_age = max(ages, default=0)
    bins = Counter(
        min(20, 1 + 20 * (age - min_age) // (max_age - min_age or 1)) for age in ages
    )
    expected += [
        ("age_histogram", str(bin_id), None, count) for bin_id, count in bins.items()
    ]
    assert_same_rows(rows, expected)


def credit_distance(rows, db):
    graph = _get_collaborators(db)
    sources = sorted(graph, key=lambda name: (-len(graph[name]), name))[:1]
    visited = {name: (0, None) for name in sources}
    frontier = sources
    while frontier:
        next_frontier = {}
        for name in sorted(frontier):
            for neighbor in graph[name] - visited.keys():
                next_frontier.setdefault(neighbor, (visited[name][0] + 1, name))
        visited |= next_frontier
        frontier = next_frontier
    assert_same_rows(rows, [(name, *path) for name, path in visited.items()])


def credit_pagerank(rows, db):
    graph = {
        name: neighbors
        for name, neighbors in _get_collaborators(db).items()
        if neighbors
    }
    scores = dict.fromkeys(graph, 1.0)
    for _ in range(200):
        scores = {
            name: 0.15
            + 0.85
            * sum(scores[neighbor] / len(graph[neighbor]) for neighbor in neighbors)
            for name, neighbors in graph.items()
        }
    assert_same_rows(
        [row[:2] for row in rows], [(name, len(graph[name])) for name in graph]
    )
    assert all(
        math.isclose(score, scores[name], rel_tol=0.01) for name, _, score in rows
    )


def approx_distinct_kpis(rows, db):
    exact = db.sql("""
        SELECT snapshot_date, chart_market, count(*), count(DISTINCT track_id),
               count(DISTINCT trim(track_name, ' ')), count(DISTINCT trim(artist_name, ' '))
        FROM chart_entries WHERE track_name IS NOT NULL AND artist_name IS NOT NULL
        GROUP BY CUBE (snapshot_date, chart_market)""")
    _assert_close_counts(rows, exact.fetchall(), exact_columns=3)


def approx_rolling_reach(rows, db):
    exact = db.sql(
        """
        WITH seen AS (SELECT DISTINCT chart_market, snapshot_date, track_id
                      FROM chart_entries WHERE track_id IS NOT NULL)
        SELECT w.chart_market, week, count(DISTINCT track_id) FILTER (snapshot_date = week),
               count(DISTINCT track_id) FILTER (snapshot_date >= week - 21),
               count(DISTINCT track_id)
        FROM (SELECT DISTINCT chart_market, snapshot_date AS week FROM seen) w
        JOIN seen s ON s.chart_market = w.chart_market AND snapshot_date <= week GROUP BY ALL"""
    )
    _assert_close_counts(rows, exact.fetchall(), exact_columns=2)


def approx_age_quantiles(rows, db):
    groups = db.sql(
        f"""
        SELECT chart_market, trim(genre, ' '), list(days_since_release)
        FROM ({load_statement("entry_facts")}) WHERE days_since_release IS NOT NULL GROUP BY ALL"""
    )
    ages = {
        (market, genre): np.array(values) for market, genre, values in groups.fetchall()
    }
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(ages[key])) for key in ages]
    )
    for market, genre, count, *percentiles in rows:
        values = ages[market, genre]
        assert percentiles == sorted(percentiles)
        for quantile, value in zip((0.25, 0.5, 0.75, 0.99), percentiles):
            assert value in values
            assert (values <= value).sum() >= (quantile - 0.01) * count
            assert (values < value).sum() <= (quantile + 0.01) * count


def approx_heavy_artists(rows, db):
    exact = db.sql("""
        SELECT chart_market, trim(artist_name, ' ') AS name, count(*),
               sum(count(*)) OVER (PARTITION BY chart_market)
        FROM chart_entries WHERE artist_name IS NOT NULL GROUP BY chart_market, name""")
    actual = {(market, name): metrics for market, name, *metrics in rows}
    assert len(actual) == len(rows)
    for market, name, count, total in exact.fetchall():
        if (market, name) in actual:
            estimate, market_entries = actual.pop((market, name))
            assert market_entries == total
            assert count >= 0.001 * total >= abs(estimate - count)
        else:
            assert count < 0.002 * total
    assert not actual


def approx_similar_charts(rows, db):
    track_sets = _get_tracks_by_chart(db, "true")
    similar_pairs = {}
    for left, right in combinations(sorted(track_sets), 2):
        overlap = len(track_sets[left] & track_sets[right])
        union_size = len(track_sets[left] | track_sets[right])
        if overlap / union_size >= 0.5:
            similar_pairs[left, right] = (left, right, overlap, overlap / union_size)
    assert_same_rows(rows, [similar_pairs[pair] for pair in {row[:2] for row in rows}])
    assert len(similar_pairs) - len(rows) <= math.ceil(len(similar_pairs) / 10)


def genre_prediction(rows, db):
    tracks = db.sql(
        """
        SELECT track_id, (SELECT max(snapshot_date) FROM chart_entries) - snapshot_date < 28,
               nullif(trim(genre, ' '), '')
        FROM chart_entries WHERE track_id IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY track_id ORDER BY snapshot_date, feed_id, entry_pos)"""
    ).fetchall()
    train_counts = Counter(
        genre for _, held_out, genre in tracks if genre and not held_out
    )
    assert_same_rows([row[:3] for row in rows], [t for t in tracks if t[1] or not t[2]])
    assert {row.predicted_genre for row in rows} <= (train_counts.keys() or {None})
    labeled_rows = [row for row in rows if row.known_genre]
    if len(labeled_rows) >= 100:
        majority_genre = train_counts.most_common(1)[0][0]
        gains = [
            (row.known_genre == row[3]) - (row.known_genre == majority_genre)
            for row in labeled_rows
        ]
        assert np.mean(gains) >= 0.15


def chart_exit_prediction(rows, db):
    previous_ranks, latest_ranks = _get_last_two_weeks_ranks(db)
    fetched_charts = {chart_id for chart_id, _ in latest_ranks}
    expected = [
        (*key, previous_ranks[key], key not in latest_ranks)
        for key in previous_ranks
        if key[0] in fetched_charts
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row.exit_probability <= 1 for row in rows)
    if len(rows) >= 500:
        negative_scores = np.sort(
            [row.exit_probability for row in rows if not row.exited]
        )
        positive_scores = [row.exit_probability for row in rows if row.exited]
        assert (
            np.searchsorted(negative_scores, positive_scores).mean()
            / len(negative_scores)
            >= 0.75
        )


def rank_forecast(rows, db):
    previous_ranks, latest_ranks = _get_last_two_weeks_ranks(db)
    expected = [
        (*key, rank, latest_ranks[key])
        for key, rank in previous_ranks.items()
        if key in latest_ranks
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(1 <= row.predicted_rank < math.inf for row in rows)
    if len(rows) >= 500:
        previous, actual, predicted = np.array([row[2:] for row in rows]).T
        assert np.linalg.norm(predicted - actual) <= 0.97 * np.linalg.norm(
            previous - actual
        )


def next_week_outlook(rows, db):
    _, latest_ranks = _get_last_two_weeks_ranks(db)
    ((next_week,),) = db.sql(
        "SELECT max(snapshot_date) + 7 FROM chart_entries"
    ).fetchall()
    assert_same_rows(
        [row[:4] for row in rows],
        [(*key, next_week, latest_ranks[key]) for key in latest_ranks],
    )
    assert all(
        0 <= row.exit_probability <= 1 <= row.predicted_rank < math.inf for row in rows
    )


def artist_segments(rows, db):
    artists = db.sql(f"""
        SELECT artist_name, chart_market, ln(1 + count(DISTINCT track_id)),
               ln(1 + count(DISTINCT track_genre)), avg((release_category = 'new_release')::INT),
               avg((release_category = 'catalogue')::INT)
        FROM ({load_statement("fact_rows")}) GROUP BY ALL""").fetchall()
    assert_same_rows([row[:2] for row in rows], [artist[:2] for artist in artists])
    if not rows:
        return
    segment_by_artist = {row[:2]: row.segment for row in rows}
    labels = np.array([segment_by_artist[artist[:2]] for artist in artists])
    features = np.array([artist[2:] for artist in artists])
    features = (features - features.mean(axis=0)) / np.maximum(
        features.std(axis=0), 1e-6
    )
    centroids = {label: features[labels == label].mean(axis=0) for label in set(labels)}
    assigned_sq_dist = ((features - [centroids[label] for label in labels]) ** 2).sum(
        axis=1
    )
    nearest_sq_dist = np.min(
        [((features - centroid) ** 2).sum(axis=1) for centroid in centroids.values()],
        axis=0,
    )
    assert set(labels) <= set(range(5))
    assert np.mean(assigned_sq_dist <= nearest_sq_dist + 1e-9) >= 0.98
    assert assigned_sq_dist.sum() <= (features**2).sum() / 2


def chart_recommendations(rows, db):
    latest_week_sql = (
        "(SELECT max(snapshot_date) FROM chart_entries WHERE track_id IS NOT NULL)"
    )
    history = _get_tracks_by_chart(db, f"snapshot_date < {latest_week_sql}")
    holdout = _get_tracks_by_chart(db, f"snapshot_date = {latest_week_sql}")
    known_tracks = set().union(*history.values())
    assert {row.chart_id for row in rows} <= history.keys()
    expected_random_hits = 0
    for chart_id, past_tracks in history.items():
        candidates, latest_tracks = known_tracks - past_tracks, holdout.get(
            chart_id, set()
        )
        chart_rows = sorted(
            (r for r in rows if r.chart_id == chart_id),
            key=lambda r: (-r.score, r.track_id),
        )
        assert [row.place for row in chart_rows] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({row.track_id for row in chart_rows} & candidates) == len(chart_rows)
        assert all(row.entered == (row.track_id in latest_tracks) for row in chart_rows)
        expected_random_hits += (
            len(chart_rows) * len(candidates & latest_tracks) / (len(candidates) or 1)
        )
    if len(holdout) >= 25:
        assert sum(row.entered for row in rows) >= 3 * expected_random_hits


def chart_anomaly_detection(rows, db):
    fetches = db.sql("""
        SELECT feed_id, size, median(size) OVER chart, count(*) OVER chart,
               quantile_disc(size, 0.85) OVER chart - quantile_disc(size, 0.15) OVER chart
        FROM (SELECT chart_id, feed_id, count(DISTINCT entry_pos) AS size
              FROM chart_entries GROUP BY ALL)
        WINDOW chart AS (PARTITION BY chart_id)""").fetchall()
    flagged = {row.feed_id: row.observed for row in rows if row.metric == "entries"}
    for feed_id, size, median_size, fetch_count, spread in fetches:
        if fetch_count >= 10 and spread <= 2 and abs(size - median_size) >= 10:
            assert flagged[feed_id] == size
        elif size == median_size:
            assert feed_id not in flagged
    assert all(abs(row.score) >= 3.5 for row in rows)
    assert len(rows) <= 0.02 * sum(fetch[1] for fetch in fetches)


def artist_entity_resolution(rows, db):
    names = db.sql(
        """
        SELECT DISTINCT artist_name,
               trim(regexp_replace(lower(nfc_normalize(artist_name)), '[\\s\\x{a0}]+', ' ', 'g'))
        FROM (SELECT artist_name FROM raw_tracks UNION SELECT artist_name FROM raw_artists)"""
    )
    keys_by_name = defaultdict(set)
    for row in rows:
        keys_by_name[row.artist_name].add(row.artist_key)
    normalized_names = {
        name: normalized for name, normalized in names.fetchall() if normalized
    }
    assert keys_by_name.keys() == normalized_names.keys()
    keys_by_normalized_name = {}
    for name, normalized in normalized_names.items():
        assert (
            keys_by_normalized_name.setdefault(normalized, keys_by_name[name])
            == keys_by_name[name]
        )
    assert len({row[:2] for row in rows}) == len(rows)
    assert len({row[2:4] for row in rows}) == len({row.artist_key for row in rows})
    for row in rows:
        performer, canonical = (
            _normalize_name(name) for name in (row.performer, row.canonical_name)
        )
        assert (
            not (performer and canonical)
            or SequenceMatcher(None, performer, canonical).ratio() >= 0.6
        ), row


def dashboard_controls(rows, db):
    files_by_item = defaultdict(set)
    for file_id, _, record in _read_csv_records(
        db, "tracks.csv", TRACK_FACT_SCHEMA, LEGACY_HEADERS
    ):
        for name in FILTER_COLUMNS:
            files_by_item[name, record[name]].add(file_id)
    for file_id, file_name, body in db.sql("FROM dashboard_files").fetchall():
        header = next(csv.reader(io.StringIO(body, newline="")), [])
        for name in header:
            files_by_item[file_name.replace("s.csv", "_header"), name].add(file_id)
        for name in LIST_COLUMNS if file_name == "tracks.csv" else ():
            if name in header or LEGACY_HEADERS.get(name) in header:
                files_by_item["list_column", name].add(file_id)
    expected = []
    for control in {control for control, _ in files_by_item}:
        items = [
            item
            for item_control, item in files_by_item
            if item_control == control and item
        ]
        items.sort(key=LIST_COLUMNS.index if control == "list_column" else None)
        expected += [
            (control, n, x, len(files_by_item[control, x]))
            for n, x in enumerate(items, 1)
        ]
    assert_same_rows(rows, expected)


def _normalize_name(name):
    return re.sub("^the |[^a-z0-9]", "", unicodedata.normalize("NFKD", name).lower())


def _read_csv_records(db, file_name, schema, legacy_headers):
    files = db.sql(
        f"SELECT file_id, body FROM dashboard_files WHERE file_name = '{file_name}'"
    )
    for file_id, body in files.fetchall():
        reader = csv.DictReader(io.StringIO(body, newline=""))
        for fields in reader:
            record = {}
            for name, dtype in schema.items():
                text = fields.get(
                    name if name in fields else legacy_headers.get(name, name)
                )
                default = "" if name in RELEASE_COLUMNS else None
                record[name] = _cast_value(text, dtype) if text else default
            yield file_id, reader.fieldnames, record


def _cast_value(text, kind):
    if kind == "string":
        return text
    try:
        if kind == "timestamp_ntz":
            return (
                datetime.fromisoformat(text)
                if re.match(r".{10} \d\d:\d\d:", text)
                else None
            )
        number = float(text)
    except ValueError:
        return None
    if kind == "double":
        return number if math.isfinite(number) else None
    in_range = abs(number) < 2 ** (31 if kind == "int" else 63)
    return int(number) if number.is_integer() and in_range else None


def _get_collaborators(db):
    collaborators = defaultdict(set)
    for name, collaborator in db.sql(load_statement("credit_pairs")).fetchall():
        collaborators[name] |= {collaborator} - {name}
    return collaborators


def _get_tracks_by_chart(db, condition):
    track_lists = db.sql(f"""
        SELECT chart_id, list(DISTINCT track_id) FROM chart_entries
        WHERE track_id IS NOT NULL AND {condition} GROUP BY chart_id""")
    return {chart_id: set(track_ids) for chart_id, track_ids in track_lists.fetchall()}


def _get_last_two_weeks_ranks(db):
    latest_week = db.sql("SELECT max(snapshot_date) FROM chart_entries").fetchall()[0][
        0
    ]
    ranks = db.sql(load_statement("chart_ranks")).fetchall()
    return [
        {
            (chart_id, track_id): rank
            for chart_id, week, track_id, rank in ranks
            if week + lag == latest_week
        }
        for lag in (timedelta(7), timedelta(0))
    ]


def _assert_close_counts(rows, expected, exact_columns):
    assert_same_rows(
        [row[:exact_columns] for row in rows], [row[:exact_columns] for row in expected]
    )
    exact_counts = {row[:exact_columns]: row[exact_columns:] for row in expected}
    pairs = [
        pair
        for row in rows
        for pair in zip(row[exact_columns:], exact_counts[row[:exact_columns]])
    ]
    within_tolerance = [
        abs(estimate - count) <= max(0.05 * count, 2) for estimate, count in pairs
    ]
    assert sum(within_tolerance) >= 0.95 * len(pairs)
    assert all(
        abs(estimate - count) <= max(0.15 * count, 5) for estimate, count in pairs
    )
