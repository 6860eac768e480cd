-- uses: classified_lines
SELECT store,
    round(sum(if(food_type = 'Vegetable', spent, 0)), 2)::DOUBLE AS vegetable,
    round(sum(if(food_type = 'Meat', spent, 0)), 2)::DOUBLE AS meat,
    round(sum(if(food_type = 'Dairy', spent, 0)), 2)::DOUBLE AS dairy,
    round(sum(if(food_type = 'Beverage', spent, 0)), 2)::DOUBLE AS beverage,
    round(sum(if(food_type = 'Seasoning', spent, 0)), 2)::DOUBLE AS seasoning,
    round(sum(if(food_type = 'Grain', spent, 0)), 2)::DOUBLE AS grain,
    round(sum(if(food_type = 'Snack', spent, 0)), 2)::DOUBLE AS snack,
    round(sum(if(food_type = 'Fruit', spent, 0)), 2)::DOUBLE AS fruit,
    round(sum(if(food_type = 'Non-food', spent, 0)), 2)::DOUBLE AS non_food,
    round(sum(spent), 2)::DOUBLE AS total
FROM classified_lines
WHERE store IS NOT NULL
GROUP BY store
