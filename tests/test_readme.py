import re
from pathlib import Path

import pytest

from textgate.plans.catalog import discover_queries
from textgate.sources.gateway_config import load_policies, read_config
from textgate.sources.word_lists import load_list, read_word_lists

README = (Path(__file__).parents[1] / "README.md").read_text()


def example(language):
    return re.search(rf"```{language}\n(.*?)```", README, re.DOTALL)[1]


def test_python_example_runs(spark, capsys):
    exec(example("python"), {"spark": spark})
    assert "rejected" in capsys.readouterr().out


def test_config_example_loads(spark, tmp_path):
    pytest.importorskip("yaml")
    path = tmp_path / "example.yaml"
    path.write_text(example("yaml"))
    assert load_list(read_word_lists(spark, str(path)), "main") == ["spam", "scam"]
    (policy,) = load_policies(read_config(spark, str(path))).policies
    assert policy.conditions == [{"tenant_id": ["t1"], "route_path": ["/chat"]}]


def test_every_query_is_listed():
    assert re.findall(r"^- `(\w+)`:", README, re.MULTILINE) == list(discover_queries())
