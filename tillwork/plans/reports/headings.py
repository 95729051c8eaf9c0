"""Localized column headings for reports."""

# The Russian heading of each report column, by report.
RUSSIAN_HEADINGS = {
    "menu": {
        "menu_name": "Название меню",
        "category": "Категория",
        "meal_name": "Название блюда",
        "price": "Цена блюда",
    },
    "open_orders": {
        "order_id": "Номер заказа",
        "order_date": "Дата заказа",
        "waiter_name": "Официант",
        "discount_label": "Скидка",
        "meal_name": "Блюдо",
        "qty": "Количество",
        "net": "Стоимость",
    },
    "close_orders": {
        "order_id": "Номер заказа",
        "order_date": "Дата заказа",
        "waiter_name": "Официант",
        "gross": "Сумма заказа",
        "discount": "Скидка",
        "net": "Платежи",
        "day_revenue": "Общая сумма выручки за сегодня",
    },
    "discounts_view": {"discount_label": "Скидка", "discount_name": "Название скидки"},
    "employee_sheet": {
        "employee_id": "Личный_номер_сотрудника",
        "full_name": "ФИО_сотрудника",
        "title": "Должность",
    },
    "staff_rating": {"revenue": "Сумма выручки", "full_name": "Сотрудник"},
    "staff_fraud": {
        "action_time": "Дата действия",
        "actor": "Пользователь",
        "action_text": "Действие",
    },
}

HEADINGS = {"english": {}, "russian": RUSSIAN_HEADINGS}
