"""Reference reader for the landing folder, built on the standard library's `csv` and `zipfile`."""

import csv
import io
import re
import zipfile
from dataclasses import dataclass, field
from datetime import datetime
from pathlib import PurePosixPath

import pyarrow.parquet as pq

from tripmart.schemas import TRIP_FIELDS

# Deliberately duplicates the library's list, so that removing a token there fails a test.
NULL_TOKENS = {
    *(
        "",
        "NULL",
        "null",
        "NA",
        "N/A",
        "n/a",
        "<NA>",
        "#NA",
        "#N/A",
        "#N/A N/A",
        "NaN",
        "nan",
        "-NaN",
        "-nan",
    ),
    *("None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
}


@dataclass
class TripFile:
    path: str
    landed: datetime
    year: int
    name: str
    data: bytes | None = None
    rows: list[dict] = field(default_factory=list)
    ragged: int = 0

    @property
    def month(self) -> int | None:
        return int(self.name[:6]) if self.name[:6].isdigit() else None


def read_trip_files(data_dir: str) -> list[TripFile]:
    """Read the trip files in every year folder. `data` is None for unreadable files."""
    files = []
    for record in pq.read_table(f"{data_dir}/trip_files.parquet").to_pylist():
        if match := re.fullmatch(
            r"raw/(\d{4})/([^/]*trips[^/]*\.(csv|zip))", record["path"]
        ):
            files.append(
                TripFile(record["path"], record["modified_at"], int(match[1]), match[2])
            )
            _parse_trip_file(files[-1], record["content"])
    return files


def _parse_trip_file(file: TripFile, data: bytes) -> None:
    try:
        if file.name.endswith(".zip"):
            archive = zipfile.ZipFile(io.BytesIO(data))
            (member,) = (
                name
                for name in archive.namelist()
                if re.fullmatch(r"[^.].*\.csv", PurePosixPath(name).name)
            )
            data = archive.read(member)
        _, *lines = filter(
            None, csv.reader(io.StringIO(data.decode("utf-8-sig"), newline=""))
        )
    except (zipfile.BadZipFile, ValueError):
        return
    file.data = data
    for line in lines:
        if len(line) == len(TRIP_FIELDS):
            values = (None if text in NULL_TOKENS else text for text in line)
            file.rows.append(
                {
                    **dict(zip(TRIP_FIELDS, values)),
                    "source_file": file.name,
                    "batch_year": file.year,
                }
            )
        else:
            file.ragged += 1
