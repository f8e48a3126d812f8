import os

import numpy as np
import pytest

from stormcast.sources.archive import Hdf5Archive, NpyArchive, point_scan, raster_scan


@pytest.fixture
def archive(tmp_path):
    # made-up arrays for the test: 5 events of 4 x 3 pixels and 49 frames
    stem = tmp_path / "WXIMG_VIL_STORMEVENTS_2019_0701_1231"
    os.makedirs(stem / "lght")
    data = np.arange(5 * 4 * 3 * 49, dtype=np.int16).reshape(5, 4, 3, 49)
    np.save(stem / "vil.npy", data)
    np.save(stem / "lght" / "S1.npy", np.array([[0.0, 35.0, -97.0, 1.5, 2.5], [60.0, 36.0, -96.0, 3.0, 4.0]]))
    return str(tmp_path), data


def test_raster_scan_reads_requested_frames(spark, archive):
    root, data = archive
    rows = spark.createDataFrame([(f"E{i}", "vil", "WXIMG_VIL_STORMEVENTS_2019_0701_1231.h5", i) for i in range(5)],
                                 "id string, img_type string, file_name string, file_index long")
    frames = raster_scan(rows, lambda: NpyArchive(root), frames=[0, 24, 48], rows_per_task=2).collect()
    assert len(frames) == 15
    for r in frames:
        i = int(r.id[1:])
        assert (r.height, r.width) == (4, 3)
        assert r.pixels == data[i, :, :, r.frame].reshape(-1).tolist()


def test_point_scan(spark, archive):
    root, _ = archive
    rows = spark.createDataFrame([("S1", "WXIMG_VIL_STORMEVENTS_2019_0701_1231.h5"),
                                  ("S2", "WXIMG_VIL_STORMEVENTS_2019_0701_1231.h5")], "id string, file_name string")
    pts = sorted(tuple(r) for r in point_scan(rows, lambda: NpyArchive(root)).collect())
    assert pts == [("S1", 0.0, 35.0, -97.0, 1.5, 2.5), ("S1", 60.0, 36.0, -96.0, 3.0, 4.0)]


def test_missing_archive_is_an_error(archive):
    with pytest.raises(FileNotFoundError):
        NpyArchive(archive[0]).points("NOT_DELIVERED.h5", "S1")


def test_hdf5_reader_needs_h5py(tmp_path):
    try:
        import h5py
    except ImportError:
        with pytest.raises(ImportError):
            Hdf5Archive(str(tmp_path))
