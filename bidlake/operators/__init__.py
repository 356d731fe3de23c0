"""DataFrame -> DataFrame operators: funnel, tags, identity, geo, graph, profiles."""
