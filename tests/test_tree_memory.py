import platform
import subprocess
import sys
from pathlib import Path

import pytest

# Run in a subprocess because the memory retained by the allocator depends on all earlier allocations.
PAGES_PER_BLOCK_SCRIPT = """
import resource
import numpy as np
from tickgrove.operators.tree_arrays import bootstrap_draws, grow

rng = np.random.default_rng(0)
features, targets = rng.normal(size=(16, 1000)).astype(np.float32), rng.normal(size=1000) + 1j
faults = []
for block in range(8):
    grow(features, targets, bootstrap_draws(1000, range(50), block), 12, 3)
    faults.append(resource.getrusage(resource.RUSAGE_SELF).ru_minflt)
print((faults[7] - faults[3]) // 4)
"""


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc",
    reason="Other allocators keep memory by other rules.",
)
def test_successive_tree_blocks_reuse_memory():
    page_faults = subprocess.check_output(
        [sys.executable, "-c", PAGES_PER_BLOCK_SCRIPT], cwd=Path(__file__).parents[1]
    )
    assert int(page_faults) < 500
