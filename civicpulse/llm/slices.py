"""Handle an Arrow batch in slices of bounded size, as a few texts may be as large as all others together."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20


def in_slices(
    values: pa.Array, sizes: pa.Array, function: Callable[[pa.Array], pa.Array], slice_bytes: int = SLICE_BYTES
) -> pa.Array:
    """Apply ``function`` to runs of rows of about ``slice_bytes`` and join the results.

    ``sizes`` holds the bytes of each row. A row larger than that makes a slice of its own.
    """
    slices = np.cumsum(sizes.to_numpy(zero_copy_only=False)) // slice_bytes
    starts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(values)]
    return pa.concat_arrays([function(values.slice(a, b - a)) for a, b in zip(starts, starts[1:])])
