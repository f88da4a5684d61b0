"""attestlake: on-chain attestation analytics on Apache Spark.

Decodes the instructions of an attestation program from landed block
files into typed event tables (credentials, schemas, attestations,
schema tokenizations, events), keeps hourly rollups current in batch or
with Structured Streaming, and reports on freshness, issuer influence,
schema adoption, claim content, expiry and tokenization. Every operator
takes and returns DataFrames.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's UDF code to Python workers by value, so executors do
# not need the package installed on their path.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
