"""DataFrame-to-DataFrame operators.

The operators share three schemas:

* **edges** ``(user_id, business_id)``: one row per interaction, including duplicates.
* **members** ``(basket_id, item)``: baskets in long form, one row per distinct item of a basket.
  Unlike an array, this form supports baskets of any size. The miners and the containment join
  also accept baskets in array form, ``(basket_id, members)``, without prior cleaning.
* **itemsets** ``(itemset, k, support)``: a sorted array of ids, its size, and the number of
  baskets that contain all of its items.

Operators that need a size to choose a plan trigger Spark jobs eagerly when called.
"""
