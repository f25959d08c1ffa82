"""Test raw file archiving."""

from hashlib import sha256

import pytest

from kerbclock.jobs.archive import ArchiveMismatchError, archive_files
from tests.support.builders import poll_files


def test_raises_when_file_differs_from_archived_copy(spark, output):
    archive_files(poll_files(spark, {"a.json": "one"}), output)
    with pytest.raises(ArchiveMismatchError):
        archive_files(poll_files(spark, {"a.json": "two"}), output)
