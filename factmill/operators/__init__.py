"""DataFrame transformations that depend on input schemas, not on table locations."""
