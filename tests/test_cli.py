"""The command line runs a load and both marts."""

import json

from doorstep.__main__ import main


def test_load_then_marts(spark, data_dir, scratch, capsys):
    main(["load", "--input", f"{data_dir}/sf0.001", "--warehouse", f"{scratch}/wh"])
    load = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert load["stats"]["files_loaded"] > 0
    assert all(s in ("loaded", "failed", "skipped") for _, s, _ in load["statuses"])
    main(["marts", "--warehouse", f"{scratch}/wh"])
    marts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert marts["orders_mart_rows"] > 0 and marts["items_mart_rows"] > 0
