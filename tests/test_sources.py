"""Raw export files and the single-sender filter."""

import os

from chatlake.operators import parse as PA
from chatlake.operators.common import filter_sender
from chatlake.session import new_run_dir
from chatlake.sources import read_export_files


def test_read_export_files(spark):
    folder = new_run_dir(spark, "test_files")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local)
    # Made-up export files for the test; the second is not valid UTF-8.
    with open(os.path.join(local, "a.txt"), "w", encoding="utf-8") as f:
        f.write("1/2/23, 9:00 am - A: hi\nthere\n1/2/23, 9:01 am - B: yo\n")
    with open(os.path.join(local, "b.txt"), "wb") as f:
        f.write(b"1/2/23, 9:00 am - C: caf\xe9\n")
    files = read_export_files(spark, local)
    rows = {os.path.basename(r.file_path): r for r in files.collect()}
    assert rows["a.txt"].valid_utf8 and not rows["b.txt"].valid_utf8
    exports = files.selectExpr("hash(file_path) AS export_id", "0L AS chat_id", "content")
    parsed = PA.parse_exports(exports)
    assert sorted((r.sender, r.message) for r in parsed.collect()) == [("A", "hi\nthere"), ("B", "yo"), ("C", "caf�")]
    assert filter_sender(parsed, "B").count() == 1 and filter_sender(parsed, None).count() == 3
