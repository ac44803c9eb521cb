"""Query name to runner, built from the runner modules (for tests)."""

from retailkit.jobs import models, rfm, sales, shop, streams

MODULES = [sales, shop, rfm, streams, models]


def runner(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)
