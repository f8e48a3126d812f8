"""Reading image sequences and lightning points out of archive files.

Catalog rows point into archive files: ``file_name``, ``img_type`` and
``file_index`` locate an event's ``height x width x frames`` array;
lightning points are stored per event id as an ``n x 5`` array
(seconds, lat, lon, x, y). ``raster_scan`` and ``point_scan`` turn the
selected rows into frame and point tables on the executors:

* rows are spread over tasks by file and by ranges of index within a file,
  so a file holding many events is read by several tasks in parallel;
* each task opens a file once through the caller's reader (a callable
  created once per task) and emits one row per frame or point;
* only the requested frames are materialized.

Readers: ``NpyArchive`` (one ``.npy`` array per file and sensor, memory
mapped) works anywhere NumPy does; ``Hdf5Archive`` needs the optional
``h5py`` package on the executors.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from stormcast.session import ship_code_to_workers

FRAME_SCHEMA = "id string, img_type string, frame int, height int, width int, pixels array<smallint>"
POINT_SCHEMA = "id string, t double, lat double, lon double, x double, y double"


class NpyArchive:
    """Arrays stored as ``<root>/<file stem>/<img_type>.npy`` (events first) and,
    for lightning, ``<root>/<file stem>/lght/<id>.npy``."""

    def __init__(self, root: str):
        self.root = root
        self._open: dict[tuple[str, str], np.ndarray] = {}

    def sequence(self, file_name: str, img_type: str, index: int) -> np.ndarray:
        key = (file_name, img_type)
        if key not in self._open:
            stem = os.path.splitext(os.path.basename(file_name))[0]
            self._open[key] = np.load(os.path.join(self.root, stem, f"{img_type}.npy"), mmap_mode="r")
        return np.asarray(self._open[key][index])

    def points(self, file_name: str, event_id: str) -> np.ndarray:
        stem = os.path.splitext(os.path.basename(file_name))[0]
        folder = os.path.join(self.root, stem, "lght")
        if not os.path.isdir(folder):  # an archive that isn't there must not pass for one without flashes
            raise FileNotFoundError(folder)
        path = os.path.join(folder, f"{event_id}.npy")
        return np.load(path) if os.path.exists(path) else np.zeros((0, 5))


class Hdf5Archive:
    """Archive files in HDF5: dataset ``<img_type>`` indexed by event position,
    lightning as one dataset per event id."""

    def __init__(self, root: str):
        import h5py  # optional: only needed where HDF5 archives are read

        self._h5py = h5py
        self.root = root
        self._open: dict[str, object] = {}

    def _file(self, file_name: str):
        if file_name not in self._open:
            self._open[file_name] = self._h5py.File(os.path.join(self.root, file_name), "r")
        return self._open[file_name]

    def sequence(self, file_name: str, img_type: str, index: int) -> np.ndarray:
        return np.asarray(self._file(file_name)[img_type][index])

    def points(self, file_name: str, event_id: str) -> np.ndarray:
        f = self._file(file_name)
        return np.asarray(f[event_id]) if event_id in f else np.zeros((0, 5))


def _spread(rows: DataFrame, rows_per_task: int, n_tasks: int | None) -> DataFrame:
    n = n_tasks or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.floor(F.col("file_index") / rows_per_task) if "file_index" in rows.columns else F.lit(0)
    return rows.repartition(n, "file_name", bucket)


def raster_scan(rows: DataFrame, make_reader: Callable[[], object], frames: Sequence[int] | None = None,
                rows_per_task: int = 64, n_tasks: int | None = None) -> DataFrame:
    """Frame rows for catalog rows ``(id, img_type, file_name, file_index)``.

    The stored array of each row is ``height x width x n_frames``; each
    requested frame (all when ``frames`` is None) becomes a row with its
    pixels flattened row-major (pixel (y, x) at ``y * width + x``).
    """
    ship_code_to_workers()
    wanted = None if frames is None else [int(f) for f in frames]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = make_reader()
        for batch in batches:
            for row in batch.itertuples(index=False):
                seq = reader.sequence(row.file_name, row.img_type, int(row.file_index))
                height, width, n_frames = seq.shape
                picks = range(n_frames) if wanted is None else [f for f in wanted if 0 <= f < n_frames]
                yield pd.DataFrame({
                    "id": row.id, "img_type": row.img_type, "frame": list(picks),
                    "height": height, "width": width,
                    "pixels": [seq[:, :, f].astype(np.int16).reshape(-1) for f in picks]})

    chosen = rows.select("id", "img_type", "file_name", "file_index")
    return _spread(chosen, rows_per_task, n_tasks).mapInPandas(read, FRAME_SCHEMA)


def point_scan(rows: DataFrame, make_reader: Callable[[], object], rows_per_task: int = 64,
               n_tasks: int | None = None) -> DataFrame:
    """Lightning point rows for catalog rows ``(id, file_name)``, keyed by event id."""
    ship_code_to_workers()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = make_reader()
        for batch in batches:
            for row in batch.itertuples(index=False):
                pts = np.asarray(reader.points(row.file_name, row.id), dtype=np.float64).reshape(-1, 5)
                if len(pts):
                    yield pd.DataFrame({"id": row.id, "t": pts[:, 0], "lat": pts[:, 1], "lon": pts[:, 2],
                                        "x": pts[:, 3], "y": pts[:, 4]})

    chosen = rows.select("id", "file_name").distinct()
    n = n_tasks or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return chosen.repartition(n, "file_name", "id").mapInPandas(read, POINT_SCHEMA)
