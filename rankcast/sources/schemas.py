"""Schemas of the input feeds and the tables shared between jobs."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


RACE_KEY_SCHEMA = schema(league_id=BIGINT, season=INT, round=INT)
START_KEY_SCHEMA = schema(RACE_KEY_SCHEMA, driver=STRING)

SHEET_LINE_SCHEMA = schema(
    driver_number=INT,
    abbreviation=STRING,
    full_name=STRING,
    team_name=STRING,
    grid_position=DOUBLE,
    finish_position=DOUBLE,
    points=DOUBLE,
    status=STRING,
    q1=STRING,
    q2=STRING,
    q3=STRING,
)
RAW_RESULTS_SCHEMA = schema(
    RACE_KEY_SCHEMA, SHEET_LINE_SCHEMA, event_name=STRING, circuit_name=STRING
)
ARCHIVE_EXPORT_SCHEMA = schema(schema(result_id=BIGINT), RAW_RESULTS_SCHEMA)
MERGED_RESULTS_SCHEMA = schema(RAW_RESULTS_SCHEMA, origin=STRING)
LAPS_SCHEMA = schema(
    START_KEY_SCHEMA,
    lap_number=INT,
    lap_time_ms=BIGINT,
    tyre=STRING,
    recorded_at=TIMESTAMP,
)

FEED_SCHEMAS = {
    "race_schedule": schema(
        schema(event_id=BIGINT),
        RACE_KEY_SCHEMA,
        event_name=STRING,
        circuit_name=STRING,
        is_testing=BOOLEAN,
        starts_at=TIMESTAMP,
    ),
    "race_results": schema(ARCHIVE_EXPORT_SCHEMA, published_at=TIMESTAMP),
    "result_files": schema(
        schema(file_id=BIGINT), RACE_KEY_SCHEMA, fetched_at=TIMESTAMP, csv_text=STRING
    ),
    "qualifying_laps": LAPS_SCHEMA,
    "race_laps": LAPS_SCHEMA,
    "race_entries": schema(
        schema(entry_id=BIGINT),
        START_KEY_SCHEMA,
        team=STRING,
        grid_position=DOUBLE,
        best_lap_ms=BIGINT,
        withdrawn=BOOLEAN,
        published_at=TIMESTAMP,
    ),
    "weather_samples": schema(
        RACE_KEY_SCHEMA,
        sampled_at=TIMESTAMP,
        air_temp=DOUBLE,
        rainfall=BOOLEAN,
        track_temp=DOUBLE,
        humidity=DOUBLE,
    ),
    "forecast_log": schema(
        schema(forecast_id=BIGINT),
        START_KEY_SCHEMA,
        model=STRING,
        score=DOUBLE,
        issued_at=TIMESTAMP,
    ),
    "search_trials": schema(
        trial_id=BIGINT,
        search_id=BIGINT,
        model=STRING,
        trees=INT,
        max_depth=INT,
        min_leaf_rows=INT,
        learning_rate=DOUBLE,
        subsample=DOUBLE,
        fold_maes=ArrayType(DOUBLE),
        ended_at=TIMESTAMP,
    ),
}

QUALIFYING_GAPS_SCHEMA = schema(
    START_KEY_SCHEMA, best_lap_ms=BIGINT, gap_to_pole=DOUBLE
)
RACE_WEATHER_SCHEMA = schema(RACE_KEY_SCHEMA, is_wet_race=INT, air_temp=DOUBLE)

CLEANED_RESULTS_SCHEMA = schema(
    START_KEY_SCHEMA,
    driver_number=INT,
    driver_name=STRING,
    team=STRING,
    grid_position=INT,
    finish_position=INT,
    points=DOUBLE,
    status=STRING,
    event_name=STRING,
    circuit=STRING,
    dnf=INT,
)
VERSIONED_RESULTS_SCHEMA = schema(
    CLEANED_RESULTS_SCHEMA, result_id=BIGINT, started=BOOLEAN
)

FEATURE_TABLE_SCHEMA = schema(
    CLEANED_RESULTS_SCHEMA,
    driver_recent_form=DOUBLE,
    team_performance=DOUBLE,
    dnf_rate_last5=DOUBLE,
    driver_points_before_race=DOUBLE,
    driver_standings_pos=INT,
    weighted_finish_form=DOUBLE,
    position_gain=INT,
    avg_position_gain=DOUBLE,
    driver_vs_field=DOUBLE,
    team_points_before_race=DOUBLE,
    constructor_standings_pos=INT,
    gap_to_pole=DOUBLE,
    teammate_delta=DOUBLE,
    is_wet_race=INT,
    air_temp=DOUBLE,
)

FINISHING_ORDER_SCHEMA = schema(
    START_KEY_SCHEMA,
    team=STRING,
    grid_position=INT,
    finish_position=INT,
    prediction=DOUBLE,
    predicted_position=INT,
    race_mae=DOUBLE,
)

TUNING_REPORT_SCHEMA = schema(
    search_id=BIGINT,
    model=STRING,
    parameter_name=STRING,
    values_tried=STRING,
    best_value=DOUBLE,
    best_trial_id=BIGINT,
    best_mae=DOUBLE,
)
