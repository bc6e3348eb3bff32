"""Training-data preparation: tokens, packing, exact and near duplicates, language, quality, archives, shards."""
