"""Test that the sample text converter lowercases A-Z and preserves all other characters."""

from __future__ import annotations

import string
import subprocess
from pathlib import Path

import pytest

from streamtally.plans.programs.calls import SAMPLE_PROGRAMS

CONVERTER = f"{SAMPLE_PROGRAMS.removeprefix('file:')}/lower_case.sh"
# Synthetic values that include shell metacharacters and cased non-ASCII characters.
VALUES = [
    "",
    "Q",
    "-n",
    string.printable,
    "*A?B[C]\\D$E `F` %s\r\n\n",
    "ÄAЖİßΩ😀ŹぁいX\x81Y\x88",
]


def run_converter(
    folder: Path, value: str, environment: dict[str, str] | None = None
) -> bytes:
    result_path = folder / "result"
    subprocess.run(
        ["/bin/sh", CONVERTER, result_path, value.encode()], env=environment, check=True
    )
    return result_path.read_bytes()


@pytest.mark.parametrize("value", VALUES)
def test_short_value_is_lowercased_without_external_commands(tmp_path, value):
    assert (
        run_converter(tmp_path, value, {"PATH": str(tmp_path)})
        == value.encode().lower()
    )


@pytest.mark.parametrize("value", VALUES)
def test_long_value_is_lowercased_without_truncation(tmp_path, value):
    assert run_converter(tmp_path, value * 1000) == value.encode().lower() * 1000


def test_lowercasing_is_consistent_across_input_lengths(tmp_path):
    for length in range(600):
        value = ("".join(VALUES) * 5)[:length]
        assert run_converter(tmp_path, value) == value.encode().lower()
