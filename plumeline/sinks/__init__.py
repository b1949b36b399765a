"""Writing results so that a rerun replaces rows instead of adding to them."""
