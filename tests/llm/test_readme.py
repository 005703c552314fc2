"""Smoke test for the Python examples in the ``llm`` subpackage's README."""

import re
from pathlib import Path

from sparkrisk import llm


def test_python_examples_run(spark, tiny, capsys):
    readme = Path(llm.__file__).with_name("README.md").read_text()
    exec(
        "\n".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL)).replace(
            '"/data"', repr(tiny)
        ),
        {},
    )
    assert re.search("sequence_id.*query_id", capsys.readouterr().out, re.DOTALL)
