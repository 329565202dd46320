"""Backfill jobs against a plain-Python reading of the landed archives."""

import datetime as dt
import hashlib
import io
import os
import zipfile

import pandas as pd


def archive_ok(content: bytes, sidecar) -> bool:
    if sidecar is not None:
        token = sidecar.split()[0].lower() if sidecar.split() else ""
        if token != hashlib.sha256(content).hexdigest():
            return False
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            text = z.read(z.namelist()[0]).decode("utf-8", errors="replace")
    except Exception:
        return False
    lines = [ln for ln in text.splitlines() if ln.strip()]
    if lines and not lines[0].split(",")[0].strip().lstrip("-").isdigit():
        lines = lines[1:]
    return any(ln.split(",")[0].strip().lstrip("-").isdigit() for ln in lines)


def expected_outcomes(tables_dir, symbols, days):
    bars = pd.read_parquet(os.path.join(tables_dir, "bars_1m.parquet"), columns=["symbol", "date"])
    stored = set(zip(bars.symbol, bars.date))
    arch = pd.read_parquet(os.path.join(tables_dir, "archives.parquet"))
    landed = {}
    for r in arch.itertuples():
        landed.setdefault((r.symbol, r.trade_date), []).append(archive_ok(r.content, r.checksum_text))
    out = {s: [0, 0, 0] for s in symbols}
    for s in symbols:
        for d in days:
            if (s, d) in stored:
                continue
            if (s, d) not in landed:
                out[s][1] += 1
            elif any(landed[(s, d)]):
                out[s][0] += 1
            else:
                out[s][2] += 1
    return out


def test_staged_tables_go_when_their_block_ends(spark):
    from barsmith.session import folder_names, shared_dir, stage, temporary_tables

    staged = lambda: {n for n in folder_names(spark, f"{shared_dir(spark)}/barsmith-stage") if n.startswith("block-")}
    kept = stage(spark.range(3), "block-kept")
    with temporary_tables(spark):
        assert stage(spark.range(5), "block-gone").count() == 5 and len(staged()) == 2
    assert len(staged()) == 1 and kept.count() == 3
