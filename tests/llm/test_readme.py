import re
from pathlib import Path

import textgate.llm
from tests.support import rows


def test_readme_example_runs(spark):
    readme = (Path(textgate.llm.__file__).parent / "README.md").read_text()
    namespace = {"spark": spark}
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    assert rows(namespace["safe"]) == [(1, "the quick brown fox jumps")]
