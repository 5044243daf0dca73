"""Render the Markdown report from the collected summary, which has one row per bucket."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Row

from lateclock.settings import PATIENT_BUCKET, WINDOW_BUCKET, ClockRules, SeasonRange

_HEADINGS = {
    "bucket_label": "Bucket",
    "fga_count": "Shots",
    "mean_text": "Mean net",
    "std_text": "Deviation",
    "median_text": "Median",
}


@dataclass(frozen=True)
class Coverage:
    """The games and seasons a report covers, and any corrupt files it skipped."""

    n_games: int
    season_from: int | None
    season_to: int | None
    n_seasons: int
    skipped_corrupt_parquet: int = 0
    skipped_corrupt_sample: Sequence[str] = ()


def render_results_table(results: Sequence[Row]) -> str:
    """Render a padded Markdown table with left-aligned labels and right-aligned numbers."""
    columns = []
    for name, heading in _HEADINGS.items():
        cells = [heading, *(str(row[name]) for row in results)]
        width = max(map(len, cells))
        if name == "bucket_label":
            cells, separator = [cell.ljust(width) for cell in cells], ":".ljust(
                width, "-"
            )
        else:
            cells, separator = [cell.rjust(width) for cell in cells], ":".rjust(
                width, "-"
            )
        columns.append([cells[0], separator, *cells[1:]])
    return "".join(f"| {' | '.join(line)} |\n" for line in zip(*columns, strict=True))


def _render_coverage_list(coverage: Coverage, seasons: SeasonRange) -> str:
    season_span = f"{coverage.season_from} to {coverage.season_to} ({coverage.n_seasons} distinct)"
    lines = [
        f"- Games: {coverage.n_games}",
        f"- Seasons in the data: {season_span if coverage.n_seasons else 'unknown'}",
        f"- Seasons asked for: {seasons.first} to {seasons.last}",
    ]
    if coverage.skipped_corrupt_parquet:
        lines.append(f"- Unreadable files skipped: {coverage.skipped_corrupt_parquet}")
        lines += [f"  - `{path}`" for path in coverage.skipped_corrupt_sample]
    return "\n".join(lines)


def _render_finding(results: Sequence[Row]) -> str:
    means = {row["shot_bucket"]: float(row["mean_text"]) for row in results}
    if WINDOW_BUCKET not in means or PATIENT_BUCKET not in means:
        return "At least one bucket has no shots, so there is nothing to compare."
    mean_diff = means[WINDOW_BUCKET] - means[PATIENT_BUCKET]
    return f"Compared with a patient shot, a window shot went with {mean_diff:+.2f} points of net."


def render_report(
    results: Sequence[Row], coverage: Coverage, rules: ClockRules, seasons: SeasonRange
) -> str:
    """Render the full report from the rows of the display table."""
    return f"""\
# Shoot early or wait? Late shots compared

## Coverage

{_render_coverage_list(coverage, seasons)}

## Parameters

- Window shots: {rules.window_low} to {rules.window_high} seconds left, both included.
- Patient shots: less than {rules.window_low} seconds left, except heaves.
- Heaves: less than {rules.min_late} seconds left and known to be beyond {rules.heave_ft:g} ft.
- Periods: {"the four quarters" if rules.regulation_only else "quarters and overtime"}.
- Net: the shooting team's lead when the period ends, minus its lead on the shot's own row.
  That row already includes a made shot's points, so net measures what happens afterwards.

## Results

Shots compared: {sum(row["fga_count"] for row in results)}

{render_results_table(results)}
{_render_finding(results)}
Teams choose when to shoot, so this describes the games and does not show what caused what.
"""
