"""Model registry that tracks training runs, their saved models and the current champion."""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from callworthy.campaign import GATE_TOLERANCE
from callworthy.models.base import Learner
from callworthy.runtime import run_concurrently, create_local_df
from callworthy.sources.tables import TABLE_SCHEMAS, to_ddl
from callworthy.sources.warehouse import Warehouse

RUN_LOG = "run_log"
REGISTRATIONS = "registrations"
TEST_SCORES = "test_scores"

PROMOTED = "promoted"
NEEDS_REVIEW = "needs_manual_review"

_RUN_SCHEMA = to_ddl(
    TABLE_SCHEMAS["model_runs"] | {"settings": "string", "model_path": "string"}
)
_REGISTRATION_SCHEMA = (
    "registry_name string, training_id bigint, run_id bigint, model_name string, model_path string,"
    " started_at timestamp_ntz, roc_auc double, champion_roc_auc double, status string"
)


def generate_id() -> int:
    """Return a random positive 63-bit integer."""
    return uuid.uuid4().int >> 65
