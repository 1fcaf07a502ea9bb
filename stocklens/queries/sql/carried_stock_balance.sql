WITH books AS (
    SELECT product_id, district_id, month, stock_end,
           first(coalesce(stock_beginning, 0)) OVER pair AS opening,
           list(coalesce(orders_received, 0) - coalesce(consumption, 0)) OVER pair AS moves
    FROM settled WINDOW pair AS (PARTITION BY product_id, district_id ORDER BY month)
)
SELECT product_id, district_id, month,
       list_reduce([opening] || moves[:-2], lambda held, move: greatest(0, held + move))
           AS book_opening,
       greatest(0, book_opening + moves[-1]) AS book_closing, stock_end,
       stock_end - book_closing AS drift
FROM books
