"""DataFrame-to-DataFrame operators.  Each composes with ``df.transform``."""
