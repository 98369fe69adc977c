"""Exports round-trip: what is written reads back as the query's rows."""

from __future__ import annotations

import os
import tempfile

from reachlist.plans import lists
from reachlist.sources import files


def _rows(df, cols):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.select(*cols).collect())


def test_list_headers_from_files(spark):
    d = tempfile.mkdtemp(prefix="reachlist-heads-")
    # Made-up list files whose first lines are the headers.
    with open(f"{d}/a.txt", "w") as fh:
        fh.write('NPI|"Last|Name"|Zip\n1|x|2\n')
    with open(f"{d}/b.txt", "w") as fh:
        fh.write("ME\tFirst Name\n1\tAnn\n")
    with open(f"{d}/c.csv", "w") as fh:
        fh.write('\ufeffNPI,"Last, Name",Zip|4\n1,x,2\n')
    got = {(os.path.basename(r.path), r.position, r.header) for r in files.list_headers(spark, d).collect()}
    assert got == {("a.txt", 0, "NPI"), ("a.txt", 1, "Last|Name"), ("a.txt", 2, "Zip"),
                   ("b.txt", 0, "ME"), ("b.txt", 1, "First Name"),
                   ("c.csv", 0, "NPI"), ("c.csv", 1, "Last, Name"), ("c.csv", 2, "Zip|4")}
