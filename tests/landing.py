"""The landed sample tables that tests read, and the settings that belong to them."""

from __future__ import annotations

import os
from datetime import datetime

# Attestation program address and reference time of the sample tables.
PROGRAM = "Be5NWpp41bHzfDNvqiwqECEdYcre4XU5bPCTiFYpFG3z"
AS_OF = "2025-09-13T00:00:00"
# When slot 0 of the tables that tests build takes place.
START = datetime(2025, 1, 1)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
