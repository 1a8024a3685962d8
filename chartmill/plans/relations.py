"""Names and layers of all warehouse tables and views."""

from chartmill.sources.warehouse import Relation

RAW_TRACKS = Relation("raw_tracks", "raw")
RAW_ARTISTS = Relation("raw_artists", "raw")

STG_TRACKS = Relation("stg_tracks", "staging")
STG_ARTISTS = Relation("stg_artists", "staging")

TRACK_FACT = Relation("fct_track_performance", "marts")
DIM_ARTISTS = Relation("dim_artists", "marts")

STARTER_FIRST = Relation("starter_first")
STARTER_SECOND = Relation("starter_second")

LOAD_LOG = Relation("load_log", "audit")
RUN_LOG = Relation("run_log", "audit")
CHECK_REPORT = Relation("check_report", "audit")
