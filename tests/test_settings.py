from datetime import date

import pytest

from quaybook.settings import DEFAULT_SETTINGS, Period, Settings, SettingsError


def test_period_covers_whole_months():
    period = Period.of_months("2023-11", "2024-02")
    assert (period.first_day, period.last_day, period.month_count) == (
        date(2023, 11, 1),
        date(2024, 2, 29),
        4,
    )


@pytest.mark.parametrize(
    "months", [("2024-13", "2025-01"), ("2024-1", "2024-02"), ("2024-03", "2024-02")]
)
def test_rejects_invalid_period(months):
    with pytest.raises(SettingsError):
        Period.of_months(*months)


def test_json_overrides_only_specified_settings():
    assert Settings.from_json("{}") == DEFAULT_SETTINGS
    assert Settings.from_json('{"tolerance": 0.5, "backups": 2}') == Settings(
        tolerance=0.5, backups=2
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("{", "not valid JSON"),
        ("[]", "JSON object"),
        ('{"tolerence": 1}', "unknown settings: tolerence"),
        ('{"tolerance": 0}', "positive"),
        ('{"tolerance": NaN}', "positive"),
        ('{"monthly_tolerances": {"March": 1}}', "yyyy-MM"),
        ('{"monthly_tolerances": 1}', "map names"),
        ('{"same_month_only": "yes"}', "true or false"),
        ('{"quality_limits": {"null_gw": 5}}', "between 0 and 1"),
        ('{"quality_limits": {"speed": 1}}', "unknown quality limit"),
        ('{"backups": 6}', "from 1 to 5"),
        ('{"exact_items": 40}', "exact_items must be a whole number"),
        ('{"min_weight": -1}', "not negative"),
    ],
)
def test_rejects_invalid_settings(text, complaint):
    with pytest.raises(SettingsError, match=complaint):
        Settings.from_json(text)
