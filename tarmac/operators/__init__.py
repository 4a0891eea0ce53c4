"""DataFrame -> DataFrame building blocks: numbering, ordered windows, group comparisons,
profiles, encodings, splits, metrics, nearest neighbours and keyed upserts."""
