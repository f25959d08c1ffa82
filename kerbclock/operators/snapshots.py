"""Build snapshots: one row per poll of a service, with its three buses pivoted into columns.

For each rank K, a snapshot has ``dueK`` (estimated arrival time in seconds), ``etaK`` (time to
arrival in hundredths of a minute) and ``loadK``. All three are null if the rank is missing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbclock.functions.exact import seconds_to_minute_hundredths
from kerbclock.functions.loads import load_category
from kerbclock.functions.time_parsing import EstimateParser, parse_estimate
from kerbclock.operators.records import surviving_buses
from kerbclock.schemas import RANKS, SNAPSHOT_KEY


def build_snapshots(
    records: DataFrame,
    with_position: bool = False,
    parser: EstimateParser = parse_estimate,
) -> DataFrame:
    """Deduplicate flat records and pivot them into snapshots in a single shuffle.

    If ``with_position`` is set, ``positionK`` holds the ``latitude`` and ``longitude`` strings, and
    ``monitoredK`` holds the feed's flag for whether the bus is tracked.
    """
    polls = surviving_buses(records, with_position=with_position)
    return polls_to_snapshots(polls, with_position, parser)


def _rank_columns(
    rank: int, with_position: bool, parser: EstimateParser
) -> dict[str, Column]:
    """Build the snapshot columns for the deduplicated record of one rank."""
    bus = f"bus{rank}"
    columns = {
        f"due{rank}": parser(f"estimate{rank}"),
        f"load{rank}": load_category(f"code{rank}"),
    }
    if with_position:
        columns[f"position{rank}"] = F.struct(f"{bus}.latitude", f"{bus}.longitude")
        columns[f"monitored{rank}"] = F.col(f"{bus}.monitored")
    return columns


def polls_to_snapshots(
    polls: DataFrame,
    with_position: bool = False,
    parser: EstimateParser = parse_estimate,
) -> DataFrame:
    """Convert the output of ``surviving_buses`` to snapshots.

    If a poll's deduplicated ranks come from different files, each file produces its own snapshot.
    """
    # Extract each struct field once, rather than every time the parser references it.
    fields = {
        "file": "source_file",
        "estimate": "estimated_arrival_str",
        "code": "load",
    }
    raw_columns = {
        f"{name}{k}": F.col(f"bus{k}.{fields[name]}") for k in RANKS for name in fields
    }
    parsed_columns, per_file_columns = {}, {}
    for k in RANKS:
        for name, column in _rank_columns(k, with_position, parser).items():
            parsed_columns[name] = column
            per_file_columns[name] = F.expr(f"if(file{k} = source_file, {name}, NULL)")
    distinct_files_sql = (
        "file1, nullif(file2, file1), if(file3 IN (file1, file2), NULL, file3)"
    )
    return (
        polls.withColumns(raw_columns)
        .withColumns(parsed_columns)
        .selectExpr("*", f"stack({len(RANKS)}, {distinct_files_sql}) AS source_file")
        .filter("source_file IS NOT NULL")
        .withColumns(per_file_columns)
        .drop(*raw_columns, *(f"bus{k}" for k in RANKS))
        .withColumns(
            {
                f"eta{k}": seconds_to_minute_hundredths(f"due{k} - fetch_second")
                for k in RANKS
            }
        )
    )


def format_snapshots(snapshots: DataFrame) -> DataFrame:
    """Format snapshots for output, with ETAs in minutes."""
    return snapshots.selectExpr(
        *SNAPSHOT_KEY,
        *(f"eta{k} / 100 AS bus{k}_eta" for k in RANKS),
        *(f"load{k} AS bus{k}_load_category" for k in RANKS),
    )
