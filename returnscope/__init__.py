"""Return-risk analytics on Spark.

DataFrame operators that bring order, payment and refund data into one
multi-tenant canonical schema, check whether the data is ready for modelling,
build leakage-safe as-of features, split, train and score per organization,
evaluate and diagnose which segments concentrate returns, report drift, score
return-claim evidence and ingest signed payment events idempotently.

Every operator takes and returns DataFrames and keys its work by
``organization_id`` so that one job serves all tenants.
"""

__all__ = ["schema", "session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Pandas UDFs defined here are shipped to Python workers by value, so the
# workers need not have this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
