"""DataFrame-to-DataFrame operators: funnels, reports, lookups, geo, tags, identity, profiles."""
