"""Plain pandas/Python versions of the jobs, written the simple way, used
as references by the tests."""

import hashlib
import math
import re

import numpy as np
import pandas as pd

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) \
    + "    　"
DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
VALID = re.compile(r"[0-9]+(\.[0-9]*)?|\.[0-9]+")
WSC = "[" + re.escape(WS) + "]"
WORD = r"[^\W]+"


def read(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def train(folder):
    return read(folder, "train_products").drop_duplicates(subset=["sample_id"])


def parse(p):
    if p is None:
        return None
    t = p.strip(WS)
    if not DEC.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def weight(text, label="Value:"):
    if text is None:
        return None
    m = re.search(label + WSC + "*([0-9.]+)", text)
    if not m or not VALID.fullmatch(m.group(1)):
        return None
    return float(m.group(1))


def pack(text, label="Pack of "):
    m = re.search(label + "([0-9]+)", text or "")
    return m.group(1) if m else None


def unit(text, label="Unit:"):
    m = re.search(label + WSC + "*" + r"((?:(?!_)[^\W]|_)+)", text or "")
    return m.group(1) if m else None


def products(folder):
    tr = train(folder).assign(split="train")
    te = read(folder, "test_products").assign(split="test")
    return pd.concat([tr, te], ignore_index=True)


def filename(url):
    seg = [s for s in url.split("/") if s][-1]
    return seg if "." in seg else "image_" + hashlib.md5(url.encode()).hexdigest() + ".jpg"


def model_rows(folder):
    t = train(folder).copy()
    t["p"] = [parse(p) for p in t.price]
    base = t[t.catalog_content.notna() & t.p.notna()]
    lo, hi = np.quantile(base.p, 0.01), np.quantile(base.p, 0.99)
    return base[(base.p >= lo) & (base.p <= hi)]
