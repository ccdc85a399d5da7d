"""The command line runs a full load and then an incremental pass."""

import json

from docmirror import cli
from docmirror.sources import store
from tests import fixture


def test_full_then_incremental(spark, tmp_path, capsys):
    base = fixture.write(spark, str(tmp_path / "src"))
    args = ["--source", base, "--sink", str(tmp_path / "sink"), "--state", str(tmp_path / "state")]
    cli.main(["full-sync"] + args)
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out["cursors"]["film_work"].startswith("2021-01-03")
    movies = store.read_collection(spark, str(tmp_path / "sink"), "movies").count()
    assert movies == 4
    cli.main(["incremental-sync"] + args)
    assert store.read_collection(spark, str(tmp_path / "sink"), "movies").count() == movies
