"""The binary sensor-file reader with an injected decoder, on files made up for the test."""

import io
import os

import numpy as np
import pandas as pd

from helioframe.sources.sensors import decode_sensor_files, read_sensor_files, sensor_listing


def _decode(content: bytes) -> pd.DataFrame:
    # Test files are .npz archives holding a 'time' array and variable arrays.
    with np.load(io.BytesIO(content)) as data:
        return pd.DataFrame({k: data[k] for k in data.files})


def test_reader_decodes_and_skips_bad_files(spark, scratch):
    folder = os.path.join(scratch, "sensor-files")
    os.makedirs(folder)
    times = np.array(["2021-01-01T00:00:00", "2021-01-01T00:00:30", "2021-01-01T00:00:30"],
                     dtype="datetime64[us]")
    np.savez(os.path.join(folder, "p1_d20210101.npz"), time=times,
             xrsb_flux=np.array([1e-6, np.nan, 2e-6], dtype="float32"))
    np.savez(os.path.join(folder, "p2_d20210101.npz"), time=times[:1],
             xrsb=np.array([3e-6], dtype="float32"), flux=np.array([4e-6], dtype="float32"))
    with open(os.path.join(folder, "broken.npz"), "wb") as fh:
        fh.write(b"not an archive")
    df = read_sensor_files(spark, folder, _decode,
                           platform_of=lambda p: os.path.basename(p).split("_")[0])
    rows = sorted((os.path.basename(r["file_path"]), r["row_no"], r["platform"], r["xrsb_flux"],
                   r["xrsb"]) for r in df.collect())
    assert [(r[0], r[1], r[2]) for r in rows] == [
        ("p1_d20210101.npz", 0, "p1"), ("p1_d20210101.npz", 1, "p1"), ("p1_d20210101.npz", 2, "p1"),
        ("p2_d20210101.npz", 0, "p2")]
    assert rows[3][4] is not None and rows[3][3] is None
    assert dict(df.dtypes)["time"] == "timestamp_ntz"
    listed = {os.path.basename(r["file_path"]): r for r in sensor_listing(
        decode_sensor_files(spark, folder, _decode)).collect()}
    assert listed["p2_d20210101.npz"]["variables"] == ["xrsb", "flux"]
    assert listed["p1_d20210101.npz"]["problem"] is None
    assert listed["broken.npz"]["problem"] and not listed["broken.npz"]["variables"]
