"""Table and column descriptions for the marketplace staging models."""

# The grain of each source's staging model.
TABLE_DESCRIPTIONS = {
    "customers": "The buyer's details as given for one order.",
    "geolocation": "One observed position within a zip prefix; observations may repeat.",
    "order_items": "One unit sold in an order.",
    "order_payments": "One payment towards an order.",
    "order_reviews": "One review as it applies to one order.",
    "orders": "One order as it stood when it was sent.",
    "products": "One product on offer.",
    "sellers": "One merchant who sells on the marketplace.",
    "product_category_name_translation": "One product category with its English name.",
}

# Keyed by staged column name. A name has the same meaning in every model that uses it.
COLUMN_DESCRIPTIONS = {
    "customer_id": "The customer record, of which each order has its own.",
    "customer_unique_id": "The person behind the customer record, across orders.",
    "customer_zip_code_prefix": "The first five digits of the buyer's postal code.",
    "customer_city": "The buyer's city, spelt as it was sent.",
    "customer_state": "The code of the buyer's state.",
    "geolocation_zip_code_prefix": "The five-digit postal prefix that was observed.",
    "geolocation_lat": "Latitude in degrees.",
    "geolocation_lng": "Longitude in degrees.",
    "geolocation_city": "The city reported with the position.",
    "geolocation_state": "The state reported with the position.",
    "order_id": "The order.",
    "order_item_id": "The number of the unit within its order.",
    "product_id": "The product.",
    "seller_id": "The seller.",
    "shipping_limit_at": "The seller's deadline for handing the unit to the carrier.",
    "price": "The price of the unit, without freight.",
    "freight_value": "The freight charged for the unit.",
    "payment_sequential": "The number of the payment within its order.",
    "payment_type": "The means of payment.",
    "payment_installments": "The number of installments that the buyer chose.",
    "payment_value": "The amount paid.",
    "review_id": "The review, which may cover several orders.",
    "review_score": "The buyer's rating, from 1 for the worst to 5 for the best.",
    "review_comment_title": "The title of the comment, if there is one.",
    "review_comment_message": "The text of the comment, if there is one.",
    "review_request_date": "The day on which the buyer was asked for a review.",
    "review_answered_at": "When the buyer gave the review.",
    "order_status": "How far the order had come.",
    "purchased_at": "When the order was placed.",
    "approved_at": "When its payment was approved; null until then.",
    "delivered_to_carrier_at": "When the carrier took it over; null until then.",
    "delivered_to_customer_at": "When it reached the buyer; null until then.",
    "estimated_delivery_at": "The delivery day that the buyer was promised.",
    "product_category_name": "The product category, in Portuguese.",
    "product_name_length": "The characters in the product's name.",
    "product_description_length": "The characters in the product's description.",
    "product_photo_count": "The number of photos in the listing.",
    "product_weight_g": "Weight in grams.",
    "product_length_cm": "Length in centimetres.",
    "product_height_cm": "Height in centimetres.",
    "product_width_cm": "Width in centimetres.",
    "seller_zip_code_prefix": "The first five digits of the seller's postal code.",
    "seller_city": "The seller's city, spelt as it was sent.",
    "seller_state": "The code of the seller's state.",
    "product_category_name_english": "The product category, in English.",
    "_source_file": "The file that brought the row, as a path below the source folder.",
    "_loaded_at": "The instant of the load that brought the row.",
}
