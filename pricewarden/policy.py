"""Thresholds and parameters that define the surveillance policy."""

from typing import NamedTuple

# Trailing window sizes, in price rows per fund.
VOLATILITY_WINDOW_ROWS = 20
PEAK_WINDOW_ROWS = 60
SHORT_AVERAGE_WINDOW_ROWS = 7
CONTEXT_WINDOW_ROWS = 7

# Statistical detectors: z-score threshold, score quantile for flagging, and model hyperparameters.
Z_THRESHOLD = 3.0
FLAG_QUANTILE = 0.97
NUM_NEIGHBOURS = 20
FOREST_NUM_TREES = 100
FOREST_SAMPLE_SIZE = 256
FOREST_SEED = 42

# Maximum contribution of each component to the 0 to 100 risk score.
RISK_WEIGHTS = {"isolation": 30, "lof": 20, "z": 25, "breach": 25}
# The breach component reaches its maximum at this multiple of the breach threshold.
FULL_BREACH_MULTIPLE = 5
# Breaches with at least this risk score need an audit rationale.
ESCALATION_THRESHOLD = 60

# Regulatory materiality threshold for a daily move, keyed by lowercase fund type.
REQUIRED_THRESHOLDS = {
    "mmf": 0.002,
    "money market": 0.002,
    "bond": 0.005,
    "mixed": 0.005,
    "equity": 0.01,
}

DEFAULT_CURRENCY = "EUR"
TRADING_DAYS_PER_YEAR = 252
# Decimal places of a published NAV and of total net assets.
NAV_DECIMALS = 6
ASSET_DECIMALS = 2

# Error kinds for a stale price and for a price with no injected error.
STALE_KIND = "stale_price"
NO_ERROR_KIND = "none"


class AssetAssumption(NamedTuple):
    volatility: float
    drift: float


class RegimeFactors(NamedTuple):
    drift: float
    volatility: float


# Annualized volatility and drift assumed for each asset class.
ASSET_ASSUMPTIONS = {
    "Equity": AssetAssumption(0.18, 0.07),
    "Bond": AssetAssumption(0.05, 0.03),
    "Mixed": AssetAssumption(0.10, 0.05),
    "MMF": AssetAssumption(0.001, 0.035),
}

# Multipliers applied to the assumed drift and volatility in each market regime.
REGIME_FACTORS = {
    "bull": RegimeFactors(2.0, 0.8),
    "neutral": RegimeFactors(1.0, 1.0),
    "bear": RegimeFactors(-1.5, 1.5),
    "stress": RegimeFactors(-2.0, 3.0),
}
