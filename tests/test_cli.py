import inspect
import json
import sys
from types import SimpleNamespace

import pytest

from pricewarden import Store, jobs
from pricewarden.cli import main
from pricewarden.sources.schemas import BREACH_ALERTS, FINDINGS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("pricewarden.cli.build_session", lambda master, settings: spark)


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    for name in jobs.__all__:
        assert inspect.getdoc(getattr(jobs, name)).splitlines()[0] in help_text


def test_passes_options_to_job_and_writes_output(awkward, tmp_path):
    output_args = ["--output", str(tmp_path / "out"), "--format", "json"]
    main(
        [
            "worklist_budget",
            "--inputs",
            awkward,
            "--option",
            "requests_per_day=3",
            *output_args,
        ]
    )
    lines = [
        line for f in tmp_path.glob("out/*.json") for line in f.read_text().splitlines()
    ]
    assert max(json.loads(line)["requests"] for line in lines) == 3


def test_write_rationales_uses_configured_model(spark, awkward, tmp_path, monkeypatch):
    # Stub model client that echoes the temperature it is called with.
    client = SimpleNamespace(
        ask=lambda temperature, **_: json.dumps({"observation": temperature})
    )
    monkeypatch.setitem(sys.modules, "made_up_client", client)
    model_args = ["--model", "made_up_client:ask", "--model-option", "pause_seconds=0"]
    main(
        ["write_rationales", "--inputs", awkward, "--store", str(tmp_path), *model_args]
    )
    store = Store(spark, tmp_path, awkward)
    assert jobs.escalation_worklist(spark, store).isEmpty()
    assert (
        not store[FINDINGS].where("llm_rationale LIKE 'OBSERVATION: 0.1 %'").isEmpty()
    )


def test_streaming_job_writes_tables_to_configured_store(
    spark, awkward, tmp_path, capsys
):
    path_args = ["--inputs", awkward, "--store", str(tmp_path)]
    main(["stream_breach_alerts", *path_args, "--option", "files_per_batch=1"])
    assert "breach_magnitude" in capsys.readouterr().out
    assert not Store(spark, str(tmp_path), awkward)[BREACH_ALERTS].isEmpty()


def test_rejects_unknown_option_before_running_job(awkward, capsys):
    with pytest.raises(SystemExit):
        main(["kpi_summary", "--inputs", awkward, "--option", "colour=red"])
    assert "colour" in capsys.readouterr().err
