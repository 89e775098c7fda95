"""Build, deliver and measure debt-collection letter campaigns on Apache Spark."""

from dunwright.config import CampaignConfig, MinimumBalance
from dunwright.plans.campaign import Campaign
from dunwright.session import build_session
from dunwright.sources.store import StoredTable
from dunwright.sources.tables import Tables

__all__ = [
    "Campaign",
    "CampaignConfig",
    "MinimumBalance",
    "StoredTable",
    "Tables",
    "build_session",
]
