"""The library's jobs paired with their reference SQL."""

from skein.plans import flights, graph, logs, ml, people, ratings, similarity, spend, splits, sql, weather, words

CASES = {
    "top_departure_airports": (flights.top_departure_airports, flights.TOP_DEPARTURE_AIRPORTS_SQL),
    "top_delay_airports": (flights.top_delay_airports, flights.TOP_DELAY_AIRPORTS_SQL),
    "top_long_delay_airports": (flights.top_long_delay_airports, flights.TOP_LONG_DELAY_AIRPORTS_SQL),
    "top_cancellation_airports": (flights.top_cancellation_airports, flights.TOP_CANCELLATION_AIRPORTS_SQL),
    "cancellations_by_quarter": (flights.cancellations_by_quarter, flights.CANCELLATIONS_BY_QUARTER_SQL),
    "top_routes": (flights.top_routes, flights.TOP_ROUTES_SQL),
    "flight_report": (flights.flight_report, flights.FLIGHT_REPORT_SQL),
    "adjacency_edges": (graph.adjacency_edges, graph.ADJACENCY_EDGES_SQL),
    "vertex_degree": (graph.vertex_degree, graph.VERTEX_DEGREE_SQL),
    "parse_vertex_names": (graph.parse_vertex_names_job, graph.PARSE_VERTEX_NAMES_SQL),
    "lookup_vertex_name": (graph.lookup_vertex_name, graph.LOOKUP_VERTEX_NAME_SQL),
    "most_connected_vertex": (graph.most_connected_vertex, graph.MOST_CONNECTED_VERTEX_SQL),
    "most_connected_vertex_by_name": (graph.most_connected_vertex_by_name, graph.MOST_CONNECTED_VERTEX_BY_NAME_SQL),
    "bfs_seed_state": (graph.bfs_seed_state, graph.BFS_SEED_STATE_SQL),
    "bfs_iteration": (graph.bfs_iteration, graph.BFS_ITERATION_SQL),
    "bfs_distances": (graph.bfs_distances, graph.BFS_DISTANCES_SQL),
    "degrees_of_separation": (graph.degrees_of_separation, graph.DEGREES_OF_SEPARATION_SQL),
    "bfs_level_sizes": (graph.bfs_level_sizes, graph.BFS_LEVEL_SIZES_SQL),
    "sql_query": (sql.summary_sql, sql.SQL_QUERY_SQL),
    "holdout_per_user": (splits.holdout_per_user, splits.HOLDOUT_PER_USER_SQL),
    "kfold_split": (splits.kfold_split, splits.KFOLD_SPLIT_SQL),
    "rating_split_sets": (splits.rating_split_sets, splits.RATING_SPLIT_SETS_SQL),
    "assemble_features": (ml.assemble_features, ml.ASSEMBLE_FEATURES_SQL),
    "linreg_coefficients": (ml.linreg_coefficients, ml.LINREG_COEFFICIENTS_SQL),
    "parse_access_log": (logs.parse_access_log_job, logs.PARSE_ACCESS_LOG_SQL),
    "avg_friends_by_age": (people.avg_friends_by_age, people.AVG_FRIENDS_BY_AGE_SQL),
    "friends_by_age_report": (people.friends_by_age_report, people.FRIENDS_BY_AGE_REPORT_SQL),
    "teenagers": (people.teenagers, people.TEENAGERS_SQL),
    "count_by_age": (people.count_by_age, people.COUNT_BY_AGE_SQL),
    "min_temperature_by_station": (weather.min_temperature_by_station, weather.MIN_TEMPERATURE_BY_STATION_SQL),
    "min_temperature_substring": (weather.min_temperature_substring, weather.MIN_TEMPERATURE_SUBSTRING_SQL),
    "weather_fahrenheit": (weather.weather_fahrenheit, weather.WEATHER_FAHRENHEIT_SQL),
    "customer_spend": (spend.customer_spend, spend.CUSTOMER_SPEND_SQL),
    "customers_by_spend": (spend.customers_by_spend, spend.CUSTOMERS_BY_SPEND_SQL),
    "rating_histogram": (ratings.rating_histogram, ratings.RATING_HISTOGRAM_SQL),
    "item_popularity": (ratings.item_popularity, ratings.ITEM_POPULARITY_SQL),
    "items_by_popularity": (ratings.items_by_popularity, ratings.ITEMS_BY_POPULARITY_SQL),
    "top_items": (ratings.top_items, ratings.TOP_ITEMS_SQL),
    "most_popular_item": (ratings.most_popular_item, ratings.MOST_POPULAR_ITEM_SQL),
    "most_popular_title": (ratings.most_popular_title, ratings.MOST_POPULAR_TITLE_SQL),
    "user_history": (ratings.user_history, ratings.USER_HISTORY_SQL),
    "ratings_by_user": (ratings.ratings_by_user, ratings.RATINGS_BY_USER_SQL),
    "co_rated_pairs": (similarity.co_rated_pairs, similarity.CO_RATED_PAIRS_SQL),
    "co_rated_pairs_symmetric": (similarity.co_rated_pairs_symmetric, similarity.CO_RATED_PAIRS_SYMMETRIC_SQL),
    "item_similarity": (similarity.item_similarity, similarity.ITEM_SIMILARITY_SQL),
    "top_similar_items": (similarity.top_similar_items, similarity.TOP_SIMILAR_ITEMS_SQL),
    "similar_items_with_saved_scores": (
        similarity.similar_items_with_saved_scores,
        similarity.SIMILAR_ITEMS_WITH_SAVED_SCORES_SQL,
    ),
    "similarity_report": (similarity.similarity_report, similarity.SIMILARITY_REPORT_SQL),
    "similarity_report_descending": (similarity.similarity_report_descending, similarity.SIMILARITY_REPORT_DESCENDING_SQL),
    "pair_similarity_metrics": (similarity.pair_similarity_metrics, similarity.PAIR_SIMILARITY_METRICS_SQL),
    "incremental_item_similarity": (similarity.incremental_item_similarity, similarity.INCREMENTAL_ITEM_SIMILARITY_SQL),
    "graph_triangles": (graph.graph_triangles, graph.GRAPH_TRIANGLES_SQL),
    "flights_near_cancellations": (flights.flights_near_cancellations, flights.FLIGHTS_NEAR_CANCELLATIONS_SQL),
    "rating_against_history": (ratings.rating_against_history, ratings.RATING_AGAINST_HISTORY_SQL),
    "daily_traffic_report": (logs.daily_traffic_report, logs.DAILY_TRAFFIC_REPORT_SQL),
    "clean_ratings": (ratings.clean_ratings, ratings.CLEAN_RATINGS_SQL),
    "item_based_recommendations": (similarity.item_based_recommendations, similarity.ITEM_BASED_RECOMMENDATIONS_SQL),
    "chapter_keywords": (words.chapter_keywords, words.CHAPTER_KEYWORDS_SQL),
    "separation_path": (graph.separation_path, graph.SEPARATION_PATH_SQL),
    "write_text_round_trip": (ratings.write_text_round_trip, ratings.ITEMS_BY_POPULARITY_SQL),
    "similar_items_all": (similarity.similar_items_all, similarity.SIMILAR_ITEMS_ALL_SQL),
    "word_count_raw": (words.word_count_raw, words.WORD_COUNT_RAW_SQL),
    "word_count_lower": (words.word_count_lower, words.WORD_COUNT_LOWER_SQL),
    "word_count_normalized": (words.word_count_normalized, words.WORD_COUNT_NORMALIZED_SQL),
    "words_by_frequency": (words.words_by_frequency, words.WORDS_BY_FREQUENCY_SQL),
    "words_by_frequency_apostrophe": (words.words_by_frequency_apostrophe, words.WORDS_BY_FREQUENCY_APOSTROPHE_SQL),
    "ascii_clean_word_counts": (words.ascii_clean_word_counts, words.ASCII_CLEAN_WORD_COUNTS_SQL),
    "tokenize_words": (words.tokenize_words, words.TOKENIZE_WORDS_SQL),
}

# Jobs whose rows come in a promised order: (name, sort key of a collected row).
ORDERED = {
    "count_by_age": lambda r: (r["age"] is not None, r["age"]),
    "rating_histogram": lambda r: (r["rating"] is not None, r["rating"]),
    "customers_by_spend": lambda r: (r["total"] is not None, r["total"], r["customer_id"]),
    "items_by_popularity": lambda r: (r["count"], r["item_id"]),
    "words_by_frequency": lambda r: (r["count"], r["word"]),
    "words_by_frequency_apostrophe": lambda r: (r["count"], r["word"]),
    "top_items": lambda r: r["rank"],
    "similarity_report_descending": lambda r: (r["title"] is not None, r["title"], r["position"]),
    "top_delay_airports": lambda r: (-r["cnt"], r["origin"]),
    "separation_path": lambda r: r["step"],
    "top_departure_airports": lambda r: (-r["total_departures"], r["origin"]),
    "top_routes": lambda r: (-r["total_flights"], r["origin"], r["dest"]),
    "similarity_report": lambda r: (r["title"] is not None, r["title"], r["score"]),
}
