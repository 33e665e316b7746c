"""Purchase-intent analytics on Spark.

From a shop's behaviour log and its shopper, catalogue and review tables, the
package cleans and profiles the data, builds per (user, product) recency
features and future-purchase labels at any cutoff day, audits and rebalances
the resulting training sets, fits gradient-boosted trees, and picks the product
each likely buyer will order.  Every step is a DataFrame transformation that
Catalyst plans as a whole, so it runs the same on a laptop and on a cluster.
"""

from cartcast.config import DEFAULT_CONFIG, FeatureConfig

__all__ = ["DEFAULT_CONFIG", "FeatureConfig"]
