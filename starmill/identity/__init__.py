"""Entity resolution: link different customer ids of the same person, which deduplicating by id cannot do."""
