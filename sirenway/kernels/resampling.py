"""Sample bootstrap percentiles from order statistics without materializing the resamples."""

from collections.abc import Iterator

import numpy as np
import pandas as pd


def draw_ranks(
    batches: Iterator[pd.DataFrame], level: float, resamples: int
) -> Iterator[pd.DataFrame]:
    """Yield the ranks and interpolation weights of each resample's percentile, given each group's `size` and `seed`.

    A resample takes the values at ranks `floor(n * u)` for n uniform variates u. Its k-th order statistic
    comes from the k-th smallest u, which is Beta(k, n - k + 1), and the next from the minimum of the larger
    u. Two draws therefore give exactly the same distribution as resampling and sorting all n values.
    """
    for batch in batches:
        for description, size, seed in batch.itertuples(index=False):
            rng = np.random.default_rng(seed % 2**64)
            lower_rank, fraction = divmod(level * (size - 1), 1)
            lower = rng.beta(lower_rank + 1, size - lower_rank, resamples)
            upper = lower + (1 - lower) * rng.beta(
                1, max(size - lower_rank - 1, 1), resamples
            )
            yield pd.DataFrame(
                {
                    "description": description,
                    "resample": np.tile(np.arange(resamples), 2),
                    "rank": np.minimum(
                        np.concatenate([lower, upper]) * size, size - 1
                    ).astype(np.int64),
                    "share": np.repeat([1 - fraction, fraction], resamples),
                    "size": size,
                }
            )
