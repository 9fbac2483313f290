"""DataFrame operators: features, topics, mixtures, articles, nearest neighbours."""
