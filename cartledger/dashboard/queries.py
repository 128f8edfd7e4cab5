"""Queries that build the dashboard tables directly from a source folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from cartledger.kpis import indicators
from cartledger.marketplace import Marketplace
from cartledger.model import facts
from cartledger.model.dimensions import CALENDAR, Calendar, with_category

WEEKEND_STATE_FILTER = "is_weekend AND year = 2018 AND customer_state IN ('QB', 'XV')"
