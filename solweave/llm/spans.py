"""Half-open ``[start, end)`` ranges."""

from __future__ import annotations


def merged(spans: list[tuple[int, int]]) -> list[dict]:
    """Ascending ranges with overlapping and touching ones made one."""
    out: list[dict] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out
