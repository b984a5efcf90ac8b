"""Reports implemented as DataFrame transformations on the typed ``ratings`` and ``movies`` tables."""
