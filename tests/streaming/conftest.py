"""Setup for streaming tests with manually supplied input. Each run restarts from the checkpoint."""

import pytest

from kerbclock.schemas import ARRIVALS

_SMALL_STATE_CONF = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
