"""Jobs that train food type classifiers on manual labels."""
