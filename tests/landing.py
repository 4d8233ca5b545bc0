"""Helpers for simulating incremental file arrival and listing a job's output files."""

import os
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq

from tests.building import make_input_table


class LandingZone:
    """A source directory that receives one table's Parquet files incrementally."""

    def __init__(self, source_dir, name):
        self.source = str(source_dir)
        self._name = name
        self._numbers = count(1)
        self._folder = source_dir / f"{name}.parquet"
        self._folder.mkdir(parents=True)

    def land(self, rows, days_old=0):
        file_number = next(self._numbers)
        path = self._folder / f"{file_number}.parquet"
        pq.write_table(make_input_table(self._name, rows), path)
        os.utime(path, (1_750_000_000 + file_number - 86_400 * days_old,) * 2)


def list_data_files(output_dir):
    """Return the non-empty Parquet files under ``output_dir``."""
    return {
        path
        for path in Path(output_dir).rglob("*.parquet")
        if pq.read_metadata(path).num_rows
    }
