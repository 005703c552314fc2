"""Tests that the README stays in sync with the code."""

import ast
import re
from pathlib import Path

import pytest

from sparkrisk.cli import main

ROOT = Path(__file__).parents[1]
README = (ROOT / "README.md").read_text()


def test_python_examples_run(spark, tiny, capsys):
    examples = "\n".join(re.findall(r"```python\n(.*?)```", README, re.DOTALL))
    exec(examples.replace('"/data"', repr(tiny)), {})
    assert "total variation" in capsys.readouterr().out


def test_all_cli_commands_are_documented(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    commands = set(re.findall(r"^    ([a-z-]+)", capsys.readouterr().out, re.MULTILINE))
    assert commands and all(
        re.search(f"`{name}`|sparkrisk {name}", README) for name in commands
    )


def test_package_imports_follow_documented_layer_order():
    layers = re.findall(r"^  (\w+)/  ", README, re.MULTILINE)
    assert len(layers) == 6
    for index, layer in enumerate(layers):
        for path in (ROOT / "sparkrisk" / layer).glob("*.py"):
            nodes = ast.walk(ast.parse(path.read_text()))
            imports = [
                node.module for node in nodes if isinstance(node, ast.ImportFrom)
            ]
            forbidden_prefixes = tuple(
                f"sparkrisk.{name}" for name in layers[index + 1 :]
            )
            assert not [
                module for module in imports if module.startswith(forbidden_prefixes)
            ], path
